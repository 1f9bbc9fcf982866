"""Latency alerts: per-record threshold alerts and the burst rule.

Burst rule: number the slow records 1, 2, ... in time order.  Record i fires
when i >= 5, it is less than 60 s after record i-4, and none of records i-4 to
i-1 fired — so the count restarts after every alert.

The rule is sequential (each alert depends on the previous one), yet it is run
without gathering a key's history in one task:

1. Slow rows are cut into fixed time chunks (six hours by default).  Each
   chunk also receives, as context, the rows of the previous chunk from the last
   60 s before its start — the only earlier rows a record can be compared with.
2. Per chunk (one `mapInPandas` pass over rows hash-partitioned by chunk and
   sorted by time), every record gets its candidate flag, and the
   fires are simulated once for each of the five possible entry states (how
   many of the chunk's first records are still blocked by an earlier alert).
   The result is a bit mask per record and, per entry state, how many records
   stay blocked after it.  Between Arrow batches only the last four times and
   five such numbers are carried, so a chunk of any size needs little memory.
3. Per key, the chunks' small transition tables are chained in time order (one
   row per non-empty chunk, so bounded by the time span, not the row count),
   giving each chunk's real entry state.
4. A record fires when its mask has the bit of its chunk's entry state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pdulens.functions.timefuncs import micros
from pdulens.session import work_dir

BURST_COUNT = 5
BURST_WINDOW_US = 60_000_000
CHUNK_US = 6 * 3_600_000_000
SLOW_MS = 500.0


def threshold_alerts(events: DataFrame, latency_col: str = "latency", threshold: float = SLOW_MS,
                     label_col: str = "sequence_number") -> DataFrame:
    """One alert per record strictly above the threshold (stateless; batch or stream)."""
    return events.filter(F.col(latency_col) > threshold).withColumn(
        "alert_message",
        F.format_string("High latency for sequence %s: %.1f ms (threshold %.0f ms)",
                        F.col(label_col).cast("string"), F.col(latency_col), F.lit(threshold)),
    )


def _simulate(t: np.ndarray, ctx: np.ndarray, before: np.ndarray, blocked: list[int], count: int, window_us: int):
    """The next sorted records of a chunk: which are its own, their masks (bit s: fires under entry
    state s), and how many records stay blocked after each, one row per entry state.

    `before` holds the times of the records just before, `blocked` the blocked records so far.
    """
    times = np.concatenate([before, t])
    candidate = np.zeros(len(times), dtype=bool)
    candidate[count - 1:] = times[count - 1:] - times[:max(0, len(times) - count + 1)] < window_us
    own = np.flatnonzero(~ctx)
    at = np.flatnonzero(candidate[len(before):][own])
    following = np.searchsorted(at, at + count).tolist()
    mask = np.zeros(len(own), dtype=np.int32)
    left = np.zeros((count, len(own)), dtype=np.int32)
    for s in range(count):
        fires, k = [], int(np.searchsorted(at, blocked[s]))
        while k < len(at):
            fires.append(k)
            k = following[k]
        fired = at[fires]
        mask[fired] |= 1 << s
        until = np.full(len(own), blocked[s])
        until[fired] = fired + count
        left[s] = np.maximum(np.maximum.accumulate(until) - np.arange(1, len(own) + 1), 0)
    return own, mask, left


def _partition_simulator(group_cols: list[str], count: int, window_us: int):
    """mapInPandas body over rows sorted by (keys, chunk, time, tie-breakers)."""

    def run(batches):
        group = None
        for pdf in batches:
            if pdf.empty:
                continue
            new = np.zeros(len(pdf), dtype=bool)
            for c in group_cols:
                codes = pd.factorize(pdf[c])[0]
                new[1:] |= codes[1:] != codes[:-1]
            starts = np.append(0, np.flatnonzero(new))
            t_all, ctx_all = pdf["_t"].to_numpy(dtype=np.int64), pdf["_ctx"].to_numpy(dtype=bool)
            parts = []
            for a, b in zip(starts, np.append(starts[1:], len(pdf))):
                key = [None if pd.isna(v) else v for v in (pdf[c].iat[a] for c in group_cols)]
                if key != group:
                    group, before, blocked, seen = key, np.zeros(0, dtype=np.int64), list(range(count)), 0
                own, mask, left = _simulate(t_all[a:b], ctx_all[a:b], before, blocked, count, window_us)
                parts.append((own + a, mask, seen + np.arange(len(own)), left))
                before, seen = np.concatenate([before, t_all[a:b]])[1 - count:], seen + len(own)
                if len(own):
                    blocked = left[:, -1].tolist()
            own, mask, nth = (np.concatenate([p[i] for p in parts]) for i in range(3))
            left = np.concatenate([p[3] for p in parts], axis=1)
            yield pdf.iloc[own].drop(columns=["_ctx"]).assign(
                _mask=mask, _nth=nth, **{f"_x{s}": left[s] for s in range(count)})

    return run


def _chain(keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk").reset_index(drop=True)
        table = pdf[[f"_x{s}" for s in range(BURST_COUNT)]].to_numpy(dtype=np.int64)
        state, entries = 0, []
        for row in table:
            entries.append(state)
            state = int(row[state])
        out = pdf[[*keys, "_chunk"]].copy()
        out["_entry"] = np.array(entries, dtype=np.int32)
        return out

    return run


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def with_chunks(slow: DataFrame, time_col: str, chunk_us: int = CHUNK_US) -> DataFrame:
    """Adds `_t` (microseconds of `time_col`) and `_chunk` (its time chunk); drops NULL times."""
    base = slow.filter(F.col(time_col).isNotNull()).withColumn("_t", micros(time_col))
    return base.withColumn("_chunk", F.floor(F.col("_t") / chunk_us).cast("long"))


def with_context(chunked: DataFrame, chunk_us: int = CHUNK_US, window_us: int = BURST_WINDOW_US) -> DataFrame:
    """Adds `_ctx`: rows in the last `window_us` of a chunk also appear, as context, in the next."""
    next_start = (F.col("_chunk") + 1) * chunk_us
    copies = F.when(F.col("_t") >= next_start - window_us, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    return chunked.withColumn("_ctx", F.explode(copies)).withColumn(
        "_chunk", F.when(F.col("_ctx"), F.col("_chunk") + 1).otherwise(F.col("_chunk")))


def simulate_chunks(ex: DataFrame, order_cols: list[str], keys: list[str] | None = None,
                    count: int = BURST_COUNT, window_us: int = BURST_WINDOW_US) -> DataFrame:
    """Own rows of each chunk with `_mask` (fires per entry state), `_nth` (place in the chunk) and
    the records blocked after each, `_x0`.. per entry state."""
    keys = keys or []
    out_fields = [f for f in ex.schema.fields if f.name != "_ctx"]
    out_schema = T.StructType(out_fields + [T.StructField("_mask", T.IntegerType()),
                                           T.StructField("_nth", T.LongType())] + [
        T.StructField(f"_x{s}", T.IntegerType()) for s in range(count)])
    ordered = ex.repartition(*keys, "_chunk").sortWithinPartitions(
        *keys, "_chunk", "_t", *[F.asc_nulls_last(c) for c in order_cols])
    return ordered.mapInPandas(_partition_simulator([*keys, "_chunk"], count, window_us), out_schema)


def chunk_summaries(sim: DataFrame, keys: list[str] | None = None, count: int = BURST_COUNT) -> DataFrame:
    """One row per (key, chunk) with its exit states, those of its last record."""
    keys = keys or []
    exits = F.max_by(F.struct(*[f"_x{s}" for s in range(count)]), "_nth").alias("_exits")
    return sim.groupBy(*keys, "_chunk").agg(exits).select(*keys, "_chunk", "_exits.*")


def chunk_entries(summary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Entry state of every chunk, chaining the chunks of each key in time order."""
    keys = keys or []
    key_fields = [f for f in summary.schema.fields if f.name in keys]
    chain_schema = T.StructType(key_fields + [T.StructField("_chunk", T.LongType()),
                                              T.StructField("_entry", T.IntegerType())])
    if keys:
        return summary.groupBy(*keys).applyInPandas(_chain(keys), chain_schema)
    one = summary.withColumn("_all", F.lit(0))
    return one.groupBy("_all").applyInPandas(lambda pdf: _chain([])(pdf.drop(columns=["_all"])), chain_schema)


def select_fires(sim: DataFrame, entries: DataFrame, keys: list[str] | None = None,
                 count: int = BURST_COUNT) -> DataFrame:
    """Rows whose mask has the bit of their chunk's entry state (helper columns dropped)."""
    keys = keys or []
    e = entries.select(*[F.col(k).alias("_e_" + k) for k in keys], F.col("_chunk").alias("_e_chunk"), "_entry")
    cond = sim["_chunk"] == e["_e_chunk"]
    for k in keys:
        cond = cond & sim[k].eqNullSafe(e["_e_" + k])
    fired = sim.join(e, cond).filter(F.expr("shiftright(_mask, _entry) & 1") == 1)
    return fired.drop("_mask", "_nth", *[f"_x{s}" for s in range(count)], "_entry", "_e_chunk", "_t", "_chunk",
                      *["_e_" + k for k in keys])


def burst_fires(slow: DataFrame, time_col: str, order_cols: list[str], keys: list[str] | None = None,
                count: int = BURST_COUNT, window_us: int = BURST_WINDOW_US,
                chunk_us: int = CHUNK_US) -> DataFrame:
    """The slow rows that fire under the burst rule (all input columns kept).

    `slow` holds only slow records; `time_col` is a timestamp; `order_cols`
    break ties after it (NULLs last).  With `keys` the rule runs separately per
    key (for example per gateway).
    """
    keys = keys or []
    if chunk_us < window_us:
        raise ValueError("chunks must be at least as wide as the burst window")
    ex = with_context(with_chunks(slow, time_col, chunk_us), chunk_us, window_us)
    sim = simulate_chunks(ex, order_cols, keys, count, window_us)
    # The per-record masks feed both the chunk chaining and the final selection;
    # writing them once to a fresh folder under the shared checkpoint root runs
    # the Python step once and cuts the lineage (a task lost later re-reads the
    # files instead of re-running the simulation).
    spark = slow.sparkSession
    staged = work_dir(spark, "burst_masks")
    schema = sim.schema
    sim.write.parquet(staged)
    sim = spark.read.schema(schema).parquet(staged)
    return select_fires(sim, chunk_entries(chunk_summaries(sim, keys, count), keys), keys, count)


def burst_alerts(tx: DataFrame, threshold: float = SLOW_MS, by_gateway: bool = False) -> DataFrame:
    """Burst alerts over stored transactions, ordered by response time, sequence number, row_id."""
    from pdulens.operators.reports import gateway_col
    slow = tx.filter(F.col("latency_ms") > threshold).select(
        "row_id", "sequence_number", "latency_ms", "submit_resp_time",
        *( [gateway_col().alias("gateway")] if by_gateway else []))
    fired = burst_fires(slow, "submit_resp_time", ["sequence_number", "row_id"],
                        keys=["gateway"] if by_gateway else None)
    cols = [F.col("row_id"), F.col("submit_resp_time").alias("alert_time"), F.col("sequence_number"),
            F.col("latency_ms"), F.lit(BURST_COUNT).alias("record_count")]
    if by_gateway:
        cols.append(F.col("gateway"))
    return fired.select(*cols)


# --- SQL statements of the same results (DuckDB dialect), for cross-checking ---------------

# The burst rule stated recursively: each alert is the first candidate at least
# five slow records after the previous alert.
BURST_ALERTS_SQL = """
WITH RECURSIVE _slow AS (
  SELECT row_id, sequence_number, latency_ms, submit_resp_time,
         row_number() OVER _w AS rn, lag(submit_resp_time, 4) OVER _w AS first_t
  FROM transaction_rows WHERE latency_ms > 500 AND submit_resp_time IS NOT NULL
  WINDOW _w AS (ORDER BY submit_resp_time, sequence_number ASC NULLS LAST, row_id)
), _cand AS (
  SELECT * FROM _slow WHERE epoch_us(submit_resp_time) - epoch_us(first_t) < 60000000
), _fired(rn) AS (
  SELECT min(rn) FROM _cand
  UNION ALL
  SELECT (SELECT min(c.rn) FROM _cand c WHERE c.rn >= f.rn + 5) FROM _fired f WHERE f.rn IS NOT NULL
)
SELECT row_id, submit_resp_time AS alert_time, sequence_number, latency_ms, 5 AS record_count
FROM _cand JOIN _fired USING (rn)
"""

BURST_ALERTS_BY_GATEWAY_SQL = """
WITH RECURSIVE _slow AS (
  SELECT row_id, sequence_number, latency_ms, submit_resp_time,
         CASE WHEN message_type = 'Submit_SM' THEN dest_ip
              WHEN message_type = 'Deliver_SM' THEN source_ip END AS gateway
  FROM transaction_rows WHERE latency_ms > 500 AND submit_resp_time IS NOT NULL
), _num AS (
  SELECT *, row_number() OVER _w AS rn, lag(submit_resp_time, 4) OVER _w AS first_t
  FROM _slow
  WINDOW _w AS (PARTITION BY gateway ORDER BY submit_resp_time, sequence_number ASC NULLS LAST, row_id)
), _cand AS (
  SELECT * FROM _num WHERE epoch_us(submit_resp_time) - epoch_us(first_t) < 60000000
), _fired(gateway, rn) AS (
  SELECT gateway, min(rn) FROM _cand GROUP BY gateway
  UNION ALL
  SELECT f.gateway, (SELECT min(c.rn) FROM _cand c
                     WHERE c.gateway IS NOT DISTINCT FROM f.gateway AND c.rn >= f.rn + 5)
  FROM _fired f WHERE f.rn IS NOT NULL
)
SELECT c.row_id, c.submit_resp_time AS alert_time, c.sequence_number, c.latency_ms, 5 AS record_count,
       c.gateway
FROM _cand c JOIN _fired f ON c.gateway IS NOT DISTINCT FROM f.gateway AND c.rn = f.rn
"""
