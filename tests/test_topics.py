"""JSON record parsing, quarantine and lateness (record values made up for tests)."""

import datetime
from pdulens import schemas as S


def _records(spark, items):
    rows = []
    for i, (topic, value, ts) in enumerate(items):
        v = value if isinstance(value, (bytes, type(None))) else value.encode()
        rows.append((topic, 0, i, ts or datetime.datetime(2026, 2, 1), None, v))
    return spark.createDataFrame(rows, S.TOPIC_MESSAGES)


def test_topic_source_reads_a_record_folder(spark, scratch):
    from pdulens.sources.topics import topic_records
    df = _records(spark, [("smpp-submit", '{"sequence_number": 1}', None),
                          ("smpp-response", '{"sequence_number": 1}', None)])
    df.write.parquet(f"{scratch}/topics")
    got = topic_records(spark, ["smpp-submit"], path=f"{scratch}/topics")
    assert got.count() == 1 and got.columns == [f.name for f in S.TOPIC_MESSAGES.fields]
