"""Parameterised SQL over the stored tables."""

from pdulens.sources.tables import run_sql


def test_bound_parameters(spark, sf001):
    q = ("SELECT count(*) AS n FROM transaction_rows "
         "WHERE latency_ms > :threshold AND message_type = :kind")
    n = run_sql(spark, sf001, q, {"threshold": 500, "kind": "Submit_SM"}).first().n
    direct = spark.read.parquet(f"{sf001}/transaction_rows.parquet").filter(
        "latency_ms > 500 AND message_type = 'Submit_SM'").count()
    assert n == direct
    # A made-up value that looks like SQL stays a value.
    none = run_sql(spark, sf001, q, {"threshold": 0, "kind": "x' OR '1'='1"}).first().n
    assert none == 0
