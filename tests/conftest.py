import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pdulens.session import get_session
    s = get_session("local[4]", **{"spark.sql.shuffle.partitions": "8",
                                   "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def packet_rows(spark, payloads_hex, start_us=1_700_000_000_000_000, step_us=1_000, **fields):
    """A packets DataFrame of IPv4 TCP rows carrying the given payloads (made up for tests)."""
    import datetime

    from pdulens import schemas as S
    rows = []
    for i, h in enumerate(payloads_hex):
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=start_us + i * step_us)
        row = {"capture_file": "test.pcap", "packet_number": i + 1, "event_time": t, "ip_version": 4,
               "ip_protocol": 6, "source_ip": "10.0.0.1", "source_port": 40000, "dest_ip": "10.0.0.2",
               "dest_port": 2775, "payload": bytes.fromhex(h.replace(" ", ""))}
        row.update({k: v[i] if isinstance(v, list) else v for k, v in fields.items()})
        rows.append(tuple(row[f.name] for f in S.PACKETS.fields))
    return spark.createDataFrame(rows, S.PACKETS)
