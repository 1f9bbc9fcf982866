"""The stored transaction table: upserts, status updates and retention.

The table is Parquet partitioned by ``day`` (UTC date of submit_time).  Each change is a
DataFrame transform (`upserted`, `status_updated`, `retained`, `maintained`) of only the
days it touches, which then replace the old ones in one step (see `sources.versions`).
Writers take a lock file so only one runs at a time.  Each stored row carries the ids
of the first and the last write it holds, so data and record change together, and
logs of upserts may be replayed or come out of order.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pdulens import schemas as S
from pdulens.functions.timefuncs import ms_between, utc_day
from pdulens.sources.versions import Version, commit, current_version, file_system, read_version

COLUMNS = S.TRANSACTION_COLUMNS
#: The writes that the submit side and the response side of a stored row come from; NULL: none.
WRITE_IDS = ["first_write_id", "last_write_id"]
STORED = T.StructType(S.TRANSACTIONS.fields + [T.StructField(c, T.LongType()) for c in WRITE_IDS])
FIRST_FIELDS = ["submit_time", "source_addr", "destination_addr", "message_type", "source_ip",
                "source_port", "dest_ip", "dest_port"]


def _as_records(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored rows and upsert writes as one frame.

    (_src, _ord) orders them for the submit side: rows stored before any write (0, by
    row_id), then writes (1, by write_id); a row that a write created counts as that write.
    """
    ids = {c: F.lit(None).cast("long") for c in WRITE_IDS if c not in stored.columns}
    by_write = F.col("first_write_id").isNotNull()
    s = stored.withColumns(ids).select(
        *COLUMNS, *WRITE_IDS, by_write.cast("int").alias("_src"),
        F.when(by_write, F.col("first_write_id")).otherwise(F.col("row_id")).alias("_ord"), F.lit(1).alias("_stored"))
    w = writes.filter(F.col("op") == "upsert").select(
        F.lit(None).cast("long").alias("row_id"),
        "sequence_number",
        F.lit(None).cast("string").alias("message_type"),
        F.lit(None).cast("string").alias("source_ip"),
        F.lit(None).cast("int").alias("source_port"),
        F.lit(None).cast("string").alias("dest_ip"),
        F.lit(None).cast("int").alias("dest_port"),
        "source_addr", "destination_addr", "submit_time", "submit_resp_time",
        ms_between("submit_resp_time", "submit_time").alias("latency_ms"),
        "command_status",
        F.col("write_id").alias("first_write_id"), F.col("write_id").alias("last_write_id"),
        F.lit(1).alias("_src"), F.col("write_id").alias("_ord"), F.lit(0).alias("_stored"),
    )
    return s.unionByName(w)


def _merged(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """`upserted` with the write ids that each row's two sides come from."""
    recs = _as_records(stored, writes)
    keyed = recs.filter(F.col("sequence_number").isNotNull())
    written = F.col("last_write_id").isNotNull()
    response = ["submit_resp_time", "latency_ms", "command_status", "last_write_id"]
    g = keyed.groupBy("sequence_number").agg(
        F.min_by(F.struct("row_id", *FIRST_FIELDS, "first_write_id", *response), F.struct("_src", "_ord")).alias("_first"),
        # Of a stored row and the same write seen again, the stored row counts: its status may be newer.
        F.max_by(F.when(written, F.struct(*response)),
                 F.when(written, F.struct("last_write_id", "_stored"))).alias("_last"),
    )
    merged = g.select(
        F.col("_first.row_id").alias("row_id"),
        "sequence_number",
        *[F.col(f"_first.{c}").alias(c) for c in [*FIRST_FIELDS, "first_write_id"]],
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(f"_first.{c}")).alias(c)
          for c in response],
    ).select(*COLUMNS, *WRITE_IDS)
    loose = recs.filter(F.col("sequence_number").isNull()).select(*COLUMNS, *WRITE_IDS)
    return merged.unionByName(loose)


def upserted(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """The table after applying upsert writes in write_id order.

    Per non-NULL sequence number the first record (stored row, else first
    write) fixes the submit-side fields; the last write, if any, sets
    submit_resp_time, command_status and latency_ms, even to NULL.  NULL keys
    never conflict: each such row or write is its own output row.
    """
    return _merged(stored, writes).select(*COLUMNS)


def status_updated(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored rows with command_status set by the last status write of their key (even to NULL)."""
    last = (
        writes.filter((F.col("op") == "status") & F.col("sequence_number").isNotNull())
        .groupBy("sequence_number")
        .agg(F.max_by(F.struct(F.col("command_status").alias("_new")), F.col("write_id")).alias("_u"))
    )
    j = stored.join(last, "sequence_number", "left")
    return j.select(
        *[F.when(F.col("_u").isNotNull(), F.col("_u._new")).otherwise(F.col("command_status"))
          .alias("command_status") if c == "command_status" else F.col(c)
          for c in [*COLUMNS, *(i for i in WRITE_IDS if i in stored.columns)]]
    )


def retention_cutoff(as_of, days: int = 30):
    from pdulens.functions.timefuncs import as_of_column
    return as_of_column(as_of) - F.expr(f"make_dt_interval({days}, 0, 0, 0)")


def retained(stored: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Rows submitted at or after as_of minus `days`, plus rows without a submit time."""
    cutoff = retention_cutoff(as_of, days)
    return stored.filter((F.col("submit_time") >= cutoff) | F.col("submit_time").isNull())


def maintained(stored: DataFrame, writes: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """The table after upserts and status writes together, in write_id order, and then retention.

    A status write sets command_status, even to NULL, of the row that has its key by then, and
    holds until a later upsert.  One without a key, or whose key has no row yet, changes nothing.
    """
    return retained(_written(stored, writes), as_of, days).select(*COLUMNS)


def _written(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """`_merged`, and status writes newer than the last upsert of their row."""
    rows = _merged(stored, writes)
    last = (writes.filter((F.col("op") == "status") & F.col("sequence_number").isNotNull()).groupBy("sequence_number")
            .agg(F.max("write_id").alias("_id"), F.max_by(F.struct("command_status"), "write_id").alias("_new")))
    newer = F.col("_id") > F.coalesce("last_write_id", F.lit(-1))
    return (rows.join(last, "sequence_number", "left")
            .withColumn("command_status", F.when(newer, F.col("_new.command_status")).otherwise(F.col("command_status")))
            .select(*rows.columns))


# --- the stored table -----------------------------------------------------------

def create_table(spark: SparkSession, path: str, rows: DataFrame | None = None) -> None:
    """Creates the day-partitioned transaction table, empty or with these rows, if it does not exist."""
    old = current_version(spark, path)
    if old.number or old.folders:
        return
    if rows is not None:
        rows = _with_day(rows.select(*COLUMNS, *[F.lit(None).cast("long").alias(c) for c in WRITE_IDS]))
    commit(spark, path, old, rows, "day")


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", utc_day("submit_time"))


def _partition(day: str | None) -> str:
    return f"day={day if day is not None else '__HIVE_DEFAULT_PARTITION__'}"


def _partitions(rows: DataFrame) -> set[str]:
    """The partitions that the rows belong to; their number is bounded by the time span."""
    return {_partition(r[0]) for r in rows.select(utc_day("submit_time").cast("string")).distinct().collect()}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as its newest version has it."""
    return read_version(spark, path, current_version(spark, path), STORED).select(*COLUMNS)


@contextmanager
def writer_lock(spark: SparkSession, path: str, expires_s: float = 6 * 3600):
    """Exclusive writer lock: an atomically created, numbered marker file in the table folder.

    A lock older than expires_s counts as left by a writer that crashed; the next
    writer then takes the next number.  No write may run longer than that.
    """
    jvm, fs, folder = file_system(spark, path)
    held = {st.getPath().getName(): st.getModificationTime() for st in fs.listStatus(folder)
            if st.getPath().getName().startswith("_writer-")} if fs.exists(folder) else {}
    if any(time.time() - made / 1000 < expires_s for made in held.values()):
        raise RuntimeError(f"another writer holds {path}/{max(held)}")
    lock = jvm.org.apache.hadoop.fs.Path(f"{path}/_writer-{len(held):06d}.lock")
    if not fs.createNewFile(lock):
        raise RuntimeError(f"another writer holds {lock}")
    try:
        yield
    finally:
        fs.delete(lock, False)


def _not_applied(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert writes that can still change the stored rows.

    A write between the first and the last one of its row changes neither side.  A row
    without a key comes from one write, which stands in for the key.
    """
    key = lambda write_id: F.coalesce("sequence_number", -1 - F.col(write_id))
    rows = stored.filter(F.col("last_write_id").isNotNull()).select(
        key("first_write_id").alias("_key"), F.col("first_write_id").alias("_from"), F.col("last_write_id").alias("_to"))
    w = writes.filter(F.col("op") == "upsert").withColumn("_of", key("write_id"))
    applied = (F.col("_of") == F.col("_key")) & (F.col("write_id") <= F.col("_to")) & (
        F.col("_from").isNull() | (F.col("write_id") >= F.col("_from")))
    return w.join(rows, applied, "left_anti").drop("_of")


def _replace_rows(spark: SparkSession, path: str, old: Version, keys: DataFrame, new: DataFrame, notes: dict | None = None,
                  also: set[str] = frozenset(), keep=None) -> int:
    """Puts `new` in place of the rows with these keys, in one step; returns the number of days rewritten.

    The days of `also` are rewritten too.  `keep`, if given, picks the rows that stay.
    """
    stored = read_version(spark, path, old, STORED)
    gone = stored.join(keys, "sequence_number", "left_semi")
    days = _partitions(gone.select("submit_time").union(new.select("submit_time"))) | also
    if not days and not notes:
        return 0
    others = read_version(spark, path, old, STORED, days).join(keys, "sequence_number", "left_anti")
    rows = new.select(*STORED.names).unionByName(others.select(*STORED.names))
    commit(spark, path, old, _with_day(rows if keep is None else keep(rows)) if days else None, "day", days, notes)
    return len(days)


def _keys(writes: DataFrame) -> DataFrame:
    return writes.select("sequence_number").filter(F.col("sequence_number").isNotNull()).distinct()


def apply_upserts(spark: SparkSession, path: str, writes: DataFrame) -> int:
    """Applies upsert writes to the stored table; returns the number of day partitions rewritten.

    Logs may come in any order and more than once: the result is that of all their
    writes in write_id order.  Only a row that retention has deleted comes back when
    its writes are replayed, until retention runs again.
    """
    create_table(spark, path)
    with writer_lock(spark, path):
        old = current_version(spark, path)
        stored = read_version(spark, path, old, STORED)
        w = _not_applied(stored, writes)
        keys = _keys(w)
        return _replace_rows(spark, path, old, keys, _merged(stored.join(keys, "sequence_number", "left_semi"), w))


def apply_status_updates(spark: SparkSession, path: str, writes: DataFrame) -> int:
    """Applies status writes to the stored table, rewriting only the days of changed rows."""
    create_table(spark, path)
    with writer_lock(spark, path):
        old = current_version(spark, path)
        keys = _keys(writes.filter(F.col("op") == "status"))
        changed = read_version(spark, path, old, STORED).join(keys, "sequence_number", "left_semi")
        return _replace_rows(spark, path, old, keys, status_updated(changed, writes))


def _expiry(spark: SparkSession, version: Version, as_of, days: int) -> tuple[set[str], set[str], int]:
    """(partitions wholly before the cutoff, the cutoff's own one, the cutoff in microseconds)."""
    # Day and time come from Spark as text and a number: Python would shift a datetime to its own time zone.
    cutoff = spark.range(1).select(retention_cutoff(as_of, days).alias("c")).select(
        utc_day("c").cast("string").alias("day"), F.unix_micros("c").alias("us")).first()
    border = _partition(cutoff["day"])
    dated = [n for n in version.folders if n != _partition(None)]
    return {n for n in dated if n < border}, {n for n in dated if n == border}, cutoff["us"]


def _not_expired(cutoff_us: int):
    return lambda rows: rows.filter(F.col("submit_time").isNull() | (F.unix_micros("submit_time") >= cutoff_us))


def apply_retention(spark: SparkSession, path: str, as_of=None, days: int = 30) -> None:
    """Deletes rows submitted before as_of minus `days`.

    Days wholly before the cutoff leave the table without being read; only the day
    that holds the cutoff is rewritten.  Rows without a submit time stay.
    """
    with writer_lock(spark, path):
        old = current_version(spark, path)
        expired, border, cutoff = _expiry(spark, old, as_of, days)
        rows = _with_day(_not_expired(cutoff)(read_version(spark, path, old, STORED, border))) if border else None
        if expired or border:
            commit(spark, path, old, rows, "day", expired | border)


def apply_maintenance(spark: SparkSession, path: str, writes: DataFrame, as_of=None, days: int = 30) -> int:
    """Brings the stored table up to date with its write log: `maintained`, in one step.

    The table notes the highest write_id applied, and writes up to it are skipped, so
    the log may be given whole each time and a repeated run changes nothing.  Returns the
    number of days rewritten or dropped.
    """
    create_table(spark, path)
    with writer_lock(spark, path):
        old = current_version(spark, path)
        new = writes.filter(F.col("write_id") > old.notes.get("last_write_id", -1))
        last = new.agg(F.max("write_id")).first()[0]
        expired, border, cutoff = _expiry(spark, old, as_of, days)
        if last is None and not expired and not border:
            return 0
        keys = _keys(new)
        stored = read_version(spark, path, old, STORED)
        state = _written(stored.join(keys, "sequence_number", "left_semi"), new)
        return _replace_rows(spark, path, old, keys, state, {} if last is None else {"last_write_id": last},
                             expired | border, _not_expired(cutoff))


# --- SQL statements of the same results (DuckDB dialect), for cross-checking ---------------

UPSERT_TRANSACTIONS_SQL = """
WITH _r AS (
  SELECT row_id, sequence_number, message_type, source_ip, source_port, dest_ip, dest_port,
         source_addr, destination_addr, submit_time, submit_resp_time, latency_ms, command_status,
         0 AS _src, row_id AS _ord
  FROM transaction_rows
  UNION ALL
  SELECT NULL, sequence_number, NULL, NULL, NULL, NULL, NULL, source_addr, destination_addr,
         submit_time, submit_resp_time, (epoch_us(submit_resp_time) - epoch_us(submit_time)) / 1000.0,
         command_status, 1, write_id
  FROM transaction_writes WHERE op = 'upsert'
), _g AS (
  SELECT sequence_number,
         arg_min({'row_id': row_id, 'message_type': message_type, 'source_ip': source_ip,
                  'source_port': source_port, 'dest_ip': dest_ip, 'dest_port': dest_port,
                  'source_addr': source_addr, 'destination_addr': destination_addr,
                  'submit_time': submit_time, 'submit_resp_time': submit_resp_time,
                  'latency_ms': latency_ms, 'command_status': command_status}, (_src, _ord)) AS f,
         arg_max({'submit_resp_time': submit_resp_time, 'latency_ms': latency_ms,
                  'command_status': command_status}, (_src, _ord)) FILTER (WHERE _src = 1) AS l
  FROM _r WHERE sequence_number IS NOT NULL GROUP BY 1
)
SELECT f.row_id, sequence_number, f.message_type, f.source_ip, f.source_port, f.dest_ip, f.dest_port,
       f.source_addr, f.destination_addr, f.submit_time,
       CASE WHEN l IS NULL THEN f.submit_resp_time ELSE l.submit_resp_time END AS submit_resp_time,
       CASE WHEN l IS NULL THEN f.latency_ms ELSE l.latency_ms END AS latency_ms,
       CASE WHEN l IS NULL THEN f.command_status ELSE l.command_status END AS command_status
FROM _g
UNION ALL
SELECT row_id, sequence_number, message_type, source_ip, source_port, dest_ip, dest_port, source_addr,
       destination_addr, submit_time, submit_resp_time, latency_ms, command_status
FROM _r WHERE sequence_number IS NULL
"""

UPDATE_STATUS_SQL = """
WITH _u AS (
  SELECT sequence_number, arg_max({'s': command_status}, write_id) AS u
  FROM transaction_writes WHERE op = 'status' AND sequence_number IS NOT NULL GROUP BY 1
)
SELECT t.row_id, t.sequence_number, t.message_type, t.source_ip, t.source_port, t.dest_ip, t.dest_port,
       t.source_addr, t.destination_addr, t.submit_time, t.submit_resp_time, t.latency_ms,
       CASE WHEN _u.u IS NULL THEN t.command_status ELSE _u.u.s END AS command_status
FROM transaction_rows t LEFT JOIN _u USING (sequence_number)
"""

RETENTION_SQL = """
SELECT * FROM transaction_rows
WHERE submit_time >= TIMESTAMPTZ '2026-03-14 12:00:00+00' - INTERVAL 30 DAY OR submit_time IS NULL
"""

# Upserts and status writes in one order, then retention.
TRANSACTION_TABLE_MAINTENANCE_SQL = f"""
WITH _rows AS ({UPSERT_TRANSACTIONS_SQL}),
_upsert AS (
  SELECT sequence_number, max(write_id) AS last_upsert FROM transaction_writes WHERE op = 'upsert' GROUP BY 1
), _status AS (
  SELECT sequence_number, max(write_id) AS id, arg_max({{'s': command_status}}, write_id) AS u
  FROM transaction_writes WHERE op = 'status' AND sequence_number IS NOT NULL GROUP BY 1
)
SELECT r.row_id, r.sequence_number, r.message_type, r.source_ip, r.source_port, r.dest_ip, r.dest_port,
       r.source_addr, r.destination_addr, r.submit_time, r.submit_resp_time, r.latency_ms,
       CASE WHEN s.id > coalesce(p.last_upsert, -1) THEN s.u.s ELSE r.command_status END AS command_status
FROM _rows r LEFT JOIN _status s USING (sequence_number) LEFT JOIN _upsert p USING (sequence_number)
WHERE r.submit_time >= TIMESTAMPTZ '2026-03-14 12:00:00+00' - INTERVAL 30 DAY OR r.submit_time IS NULL
"""
