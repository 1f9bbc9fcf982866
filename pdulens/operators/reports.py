"""Reports over the stored transaction table and the alert table.

These are the dashboard and API queries: global latency figures, per-minute
series, top-k listings, per-connection and per-gateway breakdowns.  Aggregates
run with map-side partial aggregation; scalars that a query needs twice (the
mean latency, the total row count) are computed once and joined back as a
one-row broadcast, whose size is fixed.  Top-k listings plan as
`TakeOrderedAndProject`, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import (as_of_column, hour_of, micros, minute_of, ms_between,
                                         second_of, utc_day)
from pdulens.operators.percentiles import exact_percentiles_by, join_by_keys
from pdulens.operators.sessions import sessionize

LISTING = ["row_id", "sequence_number", "submit_time", "submit_resp_time", "latency_ms",
           "source_addr", "destination_addr", "command_status"]
TEN = ["sequence_number", "source_ip", "source_port", "dest_ip", "dest_port", "message_type",
       "command_status", "submit_time", "submit_resp_time", "latency_ms"]
DEFAULT_PERCENTILES = (0.5, 0.95, 0.99)


def answered(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("latency_ms").isNotNull())


def gateway_col() -> Column:
    """The gateway end of a transaction: destination of a submit, source of a deliver."""
    return F.when(F.col("message_type") == "Submit_SM", F.col("dest_ip")).when(
        F.col("message_type") == "Deliver_SM", F.col("source_ip"))


def _seq_then_row() -> list[Column]:
    return [F.asc_nulls_last("sequence_number"), F.asc("row_id")]


# --- global latency figures ---------------------------------------------------

def latency_summary(tx: DataFrame) -> DataFrame:
    a = answered(tx)
    return a.agg(F.min("latency_ms").alias("min_latency"), F.max("latency_ms").alias("max_latency"),
                 F.avg("latency_ms").alias("avg_latency"))


def _mean(a: DataFrame) -> DataFrame:
    return a.agg(F.avg("latency_ms").alias("_mean"))


def count_vs_mean(tx: DataFrame) -> DataFrame:
    """Counts strictly above and strictly below the mean latency (two column scans)."""
    a = answered(tx).select("latency_ms")
    j = a.crossJoin(F.broadcast(_mean(a)))
    return j.agg(
        F.count(F.when(F.col("latency_ms") > F.col("_mean"), 1)).alias("high_latency_count"),
        F.count(F.when(F.col("latency_ms") < F.col("_mean"), 1)).alias("low_latency_count"),
    )


def count_above_mean(tx: DataFrame) -> DataFrame:
    return count_vs_mean(tx).select("high_latency_count")


def count_below_mean(tx: DataFrame) -> DataFrame:
    return count_vs_mean(tx).select("low_latency_count")


def latency_percentiles(tx: DataFrame, ps=DEFAULT_PERCENTILES) -> DataFrame:
    """Exact continuous percentiles (linear interpolation between order statistics)."""
    from pdulens.operators.percentiles import exact_percentiles
    return exact_percentiles(answered(tx), "latency_ms", ps,
                             ["median_latency", "p95_latency", "p99_latency"])


def latency_percentiles_approx(tx: DataFrame, ps=DEFAULT_PERCENTILES, accuracy: int = 20000) -> DataFrame:
    """Approximate percentiles with rank error at most 1/accuracy of the row count."""
    q = F.percentile_approx("latency_ms", list(ps), accuracy)
    return answered(tx).agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("median_latency"),
        F.col("_q")[1].cast("double").alias("p95_latency"),
        F.col("_q")[2].cast("double").alias("p99_latency"),
    )


def latency_histogram(tx: DataFrame, width: float = 50.0) -> DataFrame:
    b = (F.floor(F.col("latency_ms") / width) * width).cast("double")
    return answered(tx).groupBy(b.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("latency_count"), F.min("latency_ms").alias("min_latency"),
        F.max("latency_ms").alias("max_latency"), F.sum("latency_ms").alias("sum_latency"))


# --- time series ----------------------------------------------------------------

def latency_per_minute(tx: DataFrame) -> DataFrame:
    return (
        answered(tx).filter(F.col("submit_time").isNotNull())
        .groupBy(minute_of("submit_time").alias("minute"))
        .agg(F.avg("latency_ms").alias("avg_latency"))
        .orderBy("minute")
    )


def _last_hour(tx: DataFrame, as_of, hours: int = 1) -> DataFrame:
    cutoff = as_of_column(as_of) - F.expr(f"make_dt_interval(0, {hours}, 0, 0)")
    return answered(tx).filter(F.col("submit_time") > cutoff)


def count_last_hour(tx: DataFrame, as_of=None) -> DataFrame:
    return _last_hour(tx, as_of).agg(F.count(F.lit(1)).alias("request_count"))


def max_latency_last_hour(tx: DataFrame, as_of=None) -> DataFrame:
    return _last_hour(tx, as_of).agg(F.max("latency_ms").alias("max_latency"))


def message_rate(tx: DataFrame) -> DataFrame:
    return (
        tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull())
        .groupBy(minute_of("submit_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy("minute")
    )


def max_latency_rule(tx: DataFrame, threshold: float = 500.0) -> DataFrame:
    return (
        answered(tx).filter(F.col("submit_time").isNotNull())
        .groupBy(minute_of("submit_time").alias("minute"))
        .agg(F.max("latency_ms").alias("max_latency"))
        .filter(F.col("max_latency") > threshold)
    )


def error_rate_per_minute(tx: DataFrame) -> DataFrame:
    return (
        tx.filter(F.col("command_status").isNotNull() & F.col("submit_time").isNotNull())
        .groupBy(minute_of("submit_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("answered_count"),
             F.count(F.when(F.col("command_status") != 0, 1)).alias("error_count"))
        .withColumn("error_rate", F.col("error_count") / F.col("answered_count"))
        .orderBy("minute")
    )


# --- listings -----------------------------------------------------------------------

def slowest(tx: DataFrame, threshold: float = 500.0, limit: int = 100) -> DataFrame:
    return (tx.filter(F.col("latency_ms") > threshold)
            .orderBy(F.desc("latency_ms"), *_seq_then_row()).limit(limit).select(*LISTING))


def fastest(tx: DataFrame, threshold: float = 100.0, limit: int = 100) -> DataFrame:
    return (tx.filter(F.col("latency_ms") < threshold)
            .orderBy(F.asc("latency_ms"), *_seq_then_row()).limit(limit).select(*LISTING))


def failed_messages(tx: DataFrame, limit: int = 100) -> DataFrame:
    return (tx.filter(F.col("command_status") > 0)
            .orderBy(F.desc("command_status"), *_seq_then_row()).limit(limit).select(*LISTING))


def latest_transactions(tx: DataFrame, limit: int = 100) -> DataFrame:
    return (tx.orderBy(F.desc_nulls_first("submit_time"), *_seq_then_row())
            .limit(limit).select(*LISTING))


def list_transactions(tx: DataFrame, limit: int = 100) -> DataFrame:
    return (tx.filter(F.col("sequence_number").isNotNull())
            .orderBy(F.asc("sequence_number"), F.asc("row_id")).limit(limit).select(*TEN))


def _by_sequence(tx: DataFrame, sequence_number) -> DataFrame:
    """Rows with the given sequence number; None picks the smallest stored one.

    The default target is a one-row aggregate joined back as a broadcast, so the
    lookup stays one lazy plan.
    """
    if sequence_number is None:
        target = tx.agg(F.min("sequence_number").alias("_target"))
        return tx.join(F.broadcast(target), F.col("sequence_number") == F.col("_target")).drop("_target")
    return tx.filter(F.col("sequence_number") == F.lit(sequence_number))


def latency_lookup(tx: DataFrame, sequence_number=None) -> DataFrame:
    return _by_sequence(tx, sequence_number).select(
        "sequence_number", "submit_time", "submit_resp_time", "latency_ms")


def transaction_lookup(tx: DataFrame, sequence_number=None) -> DataFrame:
    return _by_sequence(tx, sequence_number).select(*TEN)


def latency_view(tx: DataFrame) -> DataFrame:
    """Answered transactions as (sequence_number, latency_ms, submit_time)."""
    return tx.filter(F.col("sequence_number").isNotNull() & F.col("latency_ms").isNotNull()).select(
        "sequence_number", "latency_ms", "submit_time")


def latency_with_transaction(tx: DataFrame) -> DataFrame:
    """Each transaction with its latency record; one output row per transaction row.

    The latency side is first reduced to one record per sequence number (the
    lowest row_id), so a repeated sequence number can never multiply rows.
    """
    t = tx.filter(F.col("sequence_number").isNotNull()).select(
        "row_id", "sequence_number", "message_type", "command_status")
    lv = (tx.filter(F.col("sequence_number").isNotNull() & F.col("latency_ms").isNotNull())
          .groupBy("sequence_number")
          .agg(F.min_by(F.struct("latency_ms", F.col("submit_time").alias("latency_submit_time")),
                        "row_id").alias("_l"))
          .select("sequence_number", "_l.*"))
    return t.join(lv, "sequence_number", "left").select(
        "row_id", "sequence_number", "message_type", "command_status", "latency_ms",
        "latency_submit_time")


# --- counts and breakdowns ------------------------------------------------------------

def error_count(tx: DataFrame) -> DataFrame:
    return tx.agg(F.count(F.when(F.col("command_status") != 0, 1)).alias("error_count"))


def count_by_source(tx: DataFrame) -> DataFrame:
    return (tx.filter(F.col("message_type") == "Submit_SM").groupBy("source_addr")
            .agg(F.count(F.lit(1)).alias("message_count")))


def status_code_breakdown(tx: DataFrame) -> DataFrame:
    counts = tx.groupBy("command_status").agg(F.count(F.lit(1)).alias("row_count"))
    total = tx.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "command_status", "row_count", (F.col("row_count") / F.col("_total")).alias("share"))


def transaction_validation(tx: DataFrame) -> DataFrame:
    """Violations of seven data-quality rules, one row per rule (always seven rows)."""
    resp_nulls = (F.col("submit_resp_time").isNull().cast("int") + F.col("latency_ms").isNull().cast("int")
                  + F.col("command_status").isNull().cast("int"))
    rules = {
        "null_sequence_number": F.col("sequence_number").isNull(),
        "null_submit_time": F.col("submit_time").isNull(),
        "negative_latency": F.col("latency_ms") < 0,
        "latency_mismatch": F.abs(F.col("latency_ms") - ms_between("submit_resp_time", "submit_time")) > 0.001,
        "partial_response": resp_nulls.between(1, 2),
        "unknown_type": ~F.coalesce(F.col("message_type").isin("Submit_SM", "Deliver_SM"), F.lit(False)),
        "blank_source_addr": F.coalesce(F.col("source_addr"), F.lit("")).rlike(r"\A[\s\p{Z}\x1c-\x1f\x85]*\z"),
    }
    counts = tx.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in rules.items()])
    stack = "stack({}, {}) as (rule, violation_count)".format(
        len(rules), ", ".join(f"'{n}', {n}" for n in rules))
    return counts.selectExpr(stack)


def latency_by_connection(tx: DataFrame) -> DataFrame:
    conn = ["source_ip", "source_port", "dest_ip", "dest_port"]
    sub = tx.filter(F.col("message_type") == "Submit_SM")
    agg = sub.groupBy(*conn).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count("latency_ms").alias("answered_count"),
        F.count(F.when(F.col("command_status") != 0, 1)).alias("error_count"),
        F.avg("latency_ms").alias("avg_latency"),
        F.max("latency_ms").alias("max_latency"))
    p95 = exact_percentiles_by(sub, "latency_ms", (0.95,), ["p95_latency"], conn)
    return join_by_keys(agg, p95, conn).select(
        *conn, "request_count", "answered_count", "error_count", "avg_latency", "p95_latency", "max_latency")


def daily_traffic_report(tx: DataFrame) -> DataFrame:
    by = ["day", "gateway"]
    base = (tx.filter(F.col("submit_time").isNotNull())
            .withColumn("day", utc_day("submit_time")).withColumn("gateway", gateway_col()))
    agg = base.groupBy(*by).agg(
        F.count(F.when(F.col("message_type") == "Submit_SM", 1)).alias("submit_count"),
        F.count(F.when(F.col("message_type") == "Deliver_SM", 1)).alias("deliver_count"),
        F.count(F.when(F.col("latency_ms").isNull(), 1)).alias("unanswered_count"),
        F.count(F.when(F.col("command_status") != 0, 1)).alias("error_count"),
        F.avg("latency_ms").alias("avg_latency"))
    p95 = exact_percentiles_by(base, "latency_ms", (0.95,), ["p95_latency"], by)
    return join_by_keys(agg, p95, by).select(
        *by, "submit_count", "deliver_count", "unanswered_count", "error_count", "avg_latency", "p95_latency")


def gateway_hourly_percentiles(tx: DataFrame, ps=DEFAULT_PERCENTILES) -> DataFrame:
    by = ["gateway", "hour"]
    base = (answered(tx).filter(F.col("submit_time").isNotNull())
            .withColumn("gateway", gateway_col()).withColumn("hour", hour_of("submit_time")))
    agg = base.groupBy(*by).agg(F.count(F.lit(1)).alias("answered_count"))
    q = exact_percentiles_by(base, "latency_ms", ps, ["p50_latency", "p95_latency", "p99_latency"], by)
    return join_by_keys(agg, q, by).select(*by, "answered_count", "p50_latency", "p95_latency", "p99_latency")


def top_senders(tx: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull()
                  & F.col("source_addr").isNotNull())
        .groupBy(utc_day("submit_time").alias("day"), "source_addr")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
    # Collation-free string order is code-point order for valid UTF-8.
    w = Window.partitionBy("day").orderBy(F.desc("message_count"), F.asc("source_addr"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("day", "rank", "source_addr", "message_count"))


def connection_peak_rate(tx: DataFrame) -> DataFrame:
    per_second = (
        tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull())
        .groupBy("source_ip", "source_port", second_of("submit_time").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_second.groupBy("source_ip", "source_port").agg(
        F.sum("n").cast("long").alias("total_count"),
        # Largest count first; among equal counts the earliest second wins.
        F.max_by("second", F.struct(F.col("n"), -micros("second"))).alias("peak_second"),
        F.max("n").alias("peak_count"),
    )


def distinct_destinations_approx(tx: DataFrame) -> DataFrame:
    """Distinct destinations per day and sender.

    Distinct triples are counted in two steps, each summed before its shuffle; that is
    exact, also for small counts, and needs no sketch per group.
    """
    return (
        tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull()
                  & F.col("source_addr").isNotNull() & F.col("destination_addr").isNotNull())
        .select(utc_day("submit_time").alias("day"), "source_addr", "destination_addr").distinct()
        .groupBy("day", "source_addr").agg(F.count(F.lit(1)).alias("destination_count"))
    )


def connection_sessions(tx: DataFrame, idle_minutes: float = 5.0) -> DataFrame:
    sub = tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull()).select(
        "source_ip", "source_port", "submit_time", "latency_ms", "row_id")
    s = sessionize(sub, ["source_ip", "source_port"], "submit_time", int(idle_minutes * 60_000_000),
                   tiebreak=["row_id"])
    return s.groupBy("source_ip", "source_port", "session_start").agg(
        F.max("submit_time").alias("session_end"),
        F.count(F.lit(1)).alias("request_count"),
        F.avg("latency_ms").alias("avg_latency"),
    ).select("source_ip", "source_port", "session_start", "session_end", "request_count", "avg_latency")


def latency_baseline_anomalies(tx: DataFrame, lookback_minutes: int = 60, min_minutes: int = 10,
                               sigmas: float = 3.0) -> DataFrame:
    """Gateway minutes whose mean latency exceeds the previous hour's mean by `sigmas` std.

    The window runs over per-minute means (one row per gateway and minute), so
    its partitions hold at most the number of minutes covered, never raw rows.
    """
    a = answered(tx).filter(F.col("submit_time").isNotNull())
    m = a.groupBy(gateway_col().alias("gateway"), minute_of("submit_time").alias("minute")).agg(
        F.avg("latency_ms").alias("avg_latency"))
    m = m.withColumn("_min_no", F.floor(F.unix_seconds("minute") / 60).cast("long"))
    w = Window.partitionBy("gateway").orderBy("_min_no").rangeBetween(-lookback_minutes, -1)
    m = (m.withColumn("baseline_mean", F.avg("avg_latency").over(w))
         .withColumn("baseline_std", F.stddev_pop("avg_latency").over(w))
         .withColumn("baseline_minutes", F.count("avg_latency").over(w)))
    return m.filter(
        (F.col("baseline_minutes") >= min_minutes)
        & (F.col("avg_latency") > F.col("baseline_mean") + sigmas * F.col("baseline_std")
           + 1e-9 * F.abs("baseline_mean"))  # equal means may differ by rounding
    ).select("gateway", "minute", "avg_latency", "baseline_mean", "baseline_std", "baseline_minutes")


# --- alerts table ---------------------------------------------------------------------

def latest_alerts(alerts: DataFrame, limit: int = 10) -> DataFrame:
    return (alerts.orderBy(F.desc("timestamp"), F.asc("alert_id")).limit(limit)
            .select("alert_id", "timestamp", F.col("alert_message").alias("message")))


def alert_counts_by_day(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("alert_count"))


# --- SQL statements of the same results (DuckDB dialect), for cross-checking ---------------

REPORT_AS_OF_SQL = "TIMESTAMPTZ '2026-03-14 12:00:00+00'"

LATENCY_SUMMARY_SQL = """
SELECT min(latency_ms) AS min_latency, max(latency_ms) AS max_latency, avg(latency_ms) AS avg_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL
"""

COUNT_ABOVE_MEAN_SQL = """
SELECT count(*) AS high_latency_count FROM transaction_rows
WHERE latency_ms > (SELECT avg(latency_ms) FROM transaction_rows)
"""

COUNT_BELOW_MEAN_SQL = """
SELECT count(*) AS low_latency_count FROM transaction_rows
WHERE latency_ms < (SELECT avg(latency_ms) FROM transaction_rows)
"""

LATENCY_PERCENTILES_SQL = """
SELECT quantile_cont(latency_ms, 0.5) AS median_latency, quantile_cont(latency_ms, 0.95) AS p95_latency,
       quantile_cont(latency_ms, 0.99) AS p99_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL
"""

LATENCY_HISTOGRAM_SQL = """
SELECT CAST(floor(latency_ms / 50) * 50 AS DOUBLE) AS bucket_start, count(*) AS latency_count,
       min(latency_ms) AS min_latency, max(latency_ms) AS max_latency, sum(latency_ms) AS sum_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL GROUP BY 1
"""

LATENCY_PER_MINUTE_SQL = """
SELECT date_trunc('minute', submit_time) AS minute, avg(latency_ms) AS avg_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL AND submit_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

COUNT_LAST_HOUR_SQL = f"""
SELECT count(*) AS request_count FROM transaction_rows
WHERE latency_ms IS NOT NULL AND submit_time > {REPORT_AS_OF_SQL} - INTERVAL 1 HOUR
"""

MAX_LATENCY_LAST_HOUR_SQL = f"""
SELECT max(latency_ms) AS max_latency FROM transaction_rows
WHERE latency_ms IS NOT NULL AND submit_time > {REPORT_AS_OF_SQL} - INTERVAL 1 HOUR
"""

MESSAGE_RATE_SQL = """
SELECT date_trunc('minute', submit_time) AS minute, count(*) AS message_count
FROM transaction_rows WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

MAX_LATENCY_RULE_SQL = """
SELECT date_trunc('minute', submit_time) AS minute, max(latency_ms) AS max_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL AND submit_time IS NOT NULL
GROUP BY 1 HAVING max(latency_ms) > 500
"""

ERROR_RATE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', submit_time) AS minute, count(*) AS answered_count,
       count(*) FILTER (WHERE command_status <> 0) AS error_count,
       count(*) FILTER (WHERE command_status <> 0) / count(*) AS error_rate
FROM transaction_rows WHERE command_status IS NOT NULL AND submit_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

_LISTING_SQL = ("row_id, sequence_number, submit_time, submit_resp_time, latency_ms, source_addr, "
                "destination_addr, command_status")
_TEN_SQL = ("sequence_number, source_ip, source_port, dest_ip, dest_port, message_type, command_status, "
            "submit_time, submit_resp_time, latency_ms")

SLOWEST_SQL = f"""
SELECT {_LISTING_SQL} FROM transaction_rows WHERE latency_ms > 500
ORDER BY latency_ms DESC, sequence_number ASC NULLS LAST, row_id LIMIT 100
"""

FASTEST_SQL = f"""
SELECT {_LISTING_SQL} FROM transaction_rows WHERE latency_ms < 100
ORDER BY latency_ms ASC, sequence_number ASC NULLS LAST, row_id LIMIT 100
"""

FAILED_MESSAGES_SQL = f"""
SELECT {_LISTING_SQL} FROM transaction_rows WHERE command_status > 0
ORDER BY command_status DESC, sequence_number ASC NULLS LAST, row_id LIMIT 100
"""

LATEST_TRANSACTIONS_SQL = f"""
SELECT {_LISTING_SQL} FROM transaction_rows
ORDER BY submit_time DESC NULLS FIRST, sequence_number ASC NULLS LAST, row_id LIMIT 100
"""

LIST_TRANSACTIONS_SQL = f"""
SELECT {_TEN_SQL} FROM transaction_rows WHERE sequence_number IS NOT NULL
ORDER BY sequence_number, row_id LIMIT 100
"""

LATENCY_LOOKUP_SQL = """
SELECT sequence_number, submit_time, submit_resp_time, latency_ms FROM transaction_rows
WHERE sequence_number = (SELECT min(sequence_number) FROM transaction_rows)
"""

TRANSACTION_LOOKUP_SQL = f"""
SELECT {_TEN_SQL} FROM transaction_rows
WHERE sequence_number = (SELECT min(sequence_number) FROM transaction_rows)
"""

LATENCY_WITH_TRANSACTION_SQL = """
SELECT t.row_id, t.sequence_number, t.message_type, t.command_status, l.v.latency_ms AS latency_ms,
       l.v.submit_time AS latency_submit_time
FROM transaction_rows t
LEFT JOIN (SELECT sequence_number, arg_min({'latency_ms': latency_ms, 'submit_time': submit_time}, row_id) AS v
           FROM transaction_rows WHERE sequence_number IS NOT NULL AND latency_ms IS NOT NULL
           GROUP BY 1) l USING (sequence_number)
WHERE t.sequence_number IS NOT NULL
"""

ERROR_COUNT_SQL = """
SELECT count(*) FILTER (WHERE command_status <> 0) AS error_count FROM transaction_rows
"""

COUNT_BY_SOURCE_SQL = """
SELECT source_addr, count(*) AS message_count FROM transaction_rows
WHERE message_type = 'Submit_SM' GROUP BY 1
"""

STATUS_CODE_BREAKDOWN_SQL = """
SELECT command_status, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM transaction_rows) AS share
FROM transaction_rows GROUP BY 1
"""

TRANSACTION_VALIDATION_SQL = """
WITH _c AS (
  SELECT
    count(*) FILTER (WHERE sequence_number IS NULL) AS null_sequence_number,
    count(*) FILTER (WHERE submit_time IS NULL) AS null_submit_time,
    count(*) FILTER (WHERE latency_ms < 0) AS negative_latency,
    count(*) FILTER (WHERE abs(latency_ms - (epoch_us(submit_resp_time) - epoch_us(submit_time)) / 1000.0)
                     > 0.001) AS latency_mismatch,
    count(*) FILTER (WHERE (CAST(submit_resp_time IS NULL AS INT) + CAST(latency_ms IS NULL AS INT)
                            + CAST(command_status IS NULL AS INT)) BETWEEN 1 AND 2) AS partial_response,
    count(*) FILTER (WHERE message_type IS NULL OR message_type NOT IN ('Submit_SM', 'Deliver_SM'))
      AS unknown_type,
    count(*) FILTER (WHERE coalesce(trim(source_addr), '') = '') AS blank_source_addr
  FROM transaction_rows
)
UNPIVOT _c ON COLUMNS(*) INTO NAME rule VALUE violation_count
"""

LATENCY_BY_CONNECTION_SQL = """
SELECT source_ip, source_port, dest_ip, dest_port, count(*) AS request_count,
       count(latency_ms) AS answered_count,
       count(*) FILTER (WHERE command_status <> 0) AS error_count,
       avg(latency_ms) AS avg_latency, quantile_cont(latency_ms, 0.95) AS p95_latency,
       max(latency_ms) AS max_latency
FROM transaction_rows WHERE message_type = 'Submit_SM' GROUP BY ALL
"""

_GATEWAY_SQL = ("CASE WHEN message_type = 'Submit_SM' THEN dest_ip "
                "WHEN message_type = 'Deliver_SM' THEN source_ip END")

DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT CAST(submit_time AS DATE) AS day, {_GATEWAY_SQL} AS gateway,
       count(*) FILTER (WHERE message_type = 'Submit_SM') AS submit_count,
       count(*) FILTER (WHERE message_type = 'Deliver_SM') AS deliver_count,
       count(*) FILTER (WHERE latency_ms IS NULL) AS unanswered_count,
       count(*) FILTER (WHERE command_status <> 0) AS error_count,
       avg(latency_ms) AS avg_latency, quantile_cont(latency_ms, 0.95) AS p95_latency
FROM transaction_rows WHERE submit_time IS NOT NULL GROUP BY 1, 2
"""

GATEWAY_HOURLY_PERCENTILES_SQL = f"""
SELECT {_GATEWAY_SQL} AS gateway, date_trunc('hour', submit_time) AS hour, count(*) AS answered_count,
       quantile_cont(latency_ms, 0.5) AS p50_latency, quantile_cont(latency_ms, 0.95) AS p95_latency,
       quantile_cont(latency_ms, 0.99) AS p99_latency
FROM transaction_rows WHERE latency_ms IS NOT NULL AND submit_time IS NOT NULL GROUP BY 1, 2
"""

TOP_SENDERS_SQL = """
WITH _c AS (
  SELECT CAST(submit_time AS DATE) AS day, source_addr, count(*) AS message_count
  FROM transaction_rows
  WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL AND source_addr IS NOT NULL
  GROUP BY 1, 2
), _r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY message_count DESC,
                                    source_addr) AS INT) AS rank
  FROM _c
)
SELECT day, rank, source_addr, message_count FROM _r WHERE rank <= 10
"""

CONNECTION_PEAK_RATE_SQL = """
WITH _s AS (
  SELECT source_ip, source_port, date_trunc('second', submit_time) AS second, count(*) AS n
  FROM transaction_rows WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT source_ip, source_port, sum(n) AS total_count,
       arg_max(second, (n, -epoch_us(second))) AS peak_second, max(n) AS peak_count
FROM _s GROUP BY 1, 2
"""

CONNECTION_SESSIONS_SQL = """
WITH _s AS (
  SELECT source_ip, source_port, submit_time, latency_ms, row_id,
         lag(submit_time) OVER (PARTITION BY source_ip, source_port ORDER BY submit_time, row_id) AS _prev
  FROM transaction_rows WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL
), _g AS (
  SELECT *, max(CASE WHEN _prev IS NULL OR epoch_us(submit_time) - epoch_us(_prev) > 300000000
                     THEN submit_time END)
              OVER (PARTITION BY source_ip, source_port ORDER BY submit_time, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM _s
)
SELECT source_ip, source_port, session_start, max(submit_time) AS session_end, count(*) AS request_count,
       avg(latency_ms) AS avg_latency
FROM _g GROUP BY 1, 2, 3
"""

LATENCY_BASELINE_ANOMALIES_SQL = f"""
WITH _m AS (
  SELECT {_GATEWAY_SQL} AS gateway, date_trunc('minute', submit_time) AS minute,
         avg(latency_ms) AS avg_latency
  FROM transaction_rows WHERE latency_ms IS NOT NULL AND submit_time IS NOT NULL GROUP BY 1, 2
), _b AS (
  SELECT a.gateway, a.minute, a.avg_latency, avg(b.avg_latency) AS baseline_mean,
         stddev_pop(b.avg_latency) AS baseline_std, count(b.avg_latency) AS baseline_minutes
  FROM _m a JOIN _m b
    ON a.gateway IS NOT DISTINCT FROM b.gateway
   AND b.minute >= a.minute - INTERVAL 60 MINUTE AND b.minute < a.minute
  GROUP BY 1, 2, 3
)
SELECT * FROM _b
WHERE baseline_minutes >= 10 AND avg_latency > baseline_mean + 3 * baseline_std
"""

LATEST_ALERTS_SQL = """
SELECT alert_id, timestamp, alert_message AS message FROM alert_rows
ORDER BY timestamp DESC, alert_id LIMIT 10
"""

ALERT_COUNTS_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS alert_count FROM alert_rows GROUP BY 1
"""


def gateway_status_breakdown(tx: DataFrame) -> DataFrame:
    """Per gateway and UTC day: answered transactions per command_status and its share of the day."""
    base = (tx.filter(F.col("command_status").isNotNull() & F.col("submit_time").isNotNull())
            .withColumn("day", utc_day("submit_time")).withColumn("gateway", gateway_col()))
    counts = base.groupBy("day", "gateway", "command_status").agg(F.count(F.lit(1)).alias("row_count"))
    # The window runs over the per-status counts of one gateway-day (a handful of rows).
    total = F.sum("row_count").over(Window.partitionBy("day", "gateway"))
    return counts.select("day", "gateway", "command_status", "row_count",
                         (F.col("row_count") / total).alias("share"))


def connection_window_occupancy(tx: DataFrame, unanswered_ms: int = 60_000,
                                bucket_us: int = 3_600_000_000) -> DataFrame:
    """Per ESME connection, the peak number of submits awaiting a response at once.

    A submit is outstanding from its submit_time until its response (or for
    `unanswered_ms` when it has none).  At one instant responses count before new
    submits.  The running count is built per (connection, hour): each hour's
    net change is summed over earlier hours (one row per hour) and carried in, so
    a busy connection never sorts its whole history in one task.
    """
    conn = ["source_ip", "source_port"]
    sub = tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull())
    start = micros("submit_time")
    end = F.coalesce(micros("submit_resp_time"), start + unanswered_ms * 1000)
    ev = sub.select(*conn, F.explode(F.array(
        F.struct(start.alias("_us"), F.lit(1).alias("_kind"), F.lit(1).alias("_d")),
        F.struct(F.greatest(end, start).alias("_us"), F.lit(0).alias("_kind"), F.lit(-1).alias("_d")),
    )).alias("_e")).select(*conn, "_e.*")
    ev = ev.withColumn("_bucket", F.floor(F.col("_us") / bucket_us))
    per_bucket = ev.groupBy(*conn, "_bucket").agg(F.sum("_d").alias("_net"))
    wk = Window.partitionBy(*conn).orderBy("_bucket")
    carry = per_bucket.withColumn(
        "_carry", F.coalesce(F.sum("_net").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ev = ev.join(carry.select(*conn, "_bucket", "_carry"), [*conn, "_bucket"])
    wb = Window.partitionBy(*conn, "_bucket").orderBy("_us", "_kind")
    ev = ev.withColumn("_open", F.col("_carry") + F.sum("_d").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    return ev.groupBy(*conn).agg(
        F.max("_open").cast("long").alias("peak_outstanding"),
        F.timestamp_micros(F.min_by("_us", F.struct(-F.col("_open"), F.col("_us")))).alias("peak_time"),
    )

GATEWAY_STATUS_BREAKDOWN_SQL = f"""
WITH _c AS (
  SELECT CAST(submit_time AS DATE) AS day, {_GATEWAY_SQL} AS gateway, command_status, count(*) AS row_count
  FROM transaction_rows WHERE command_status IS NOT NULL AND submit_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT day, gateway, command_status, row_count,
       row_count / sum(row_count) OVER (PARTITION BY day, gateway) AS share
FROM _c
"""

CONNECTION_WINDOW_OCCUPANCY_SQL = """
WITH _s AS (
  SELECT source_ip, source_port, epoch_us(submit_time) AS s,
         greatest(coalesce(epoch_us(submit_resp_time), epoch_us(submit_time) + 60000000),
                  epoch_us(submit_time)) AS e
  FROM transaction_rows WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL
), _ev AS (
  SELECT source_ip, source_port, s AS us, 1 AS kind, 1 AS d FROM _s
  UNION ALL
  SELECT source_ip, source_port, e AS us, 0 AS kind, -1 AS d FROM _s
), _o AS (
  SELECT *, sum(d) OVER (PARTITION BY source_ip, source_port ORDER BY us, kind
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
  FROM _ev
)
SELECT source_ip, source_port, max(open) AS peak_outstanding,
       make_timestamp(arg_min(us, (-open, us))) AS peak_time
FROM _o GROUP BY 1, 2
"""
