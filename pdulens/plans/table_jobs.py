"""Jobs that change the stored transaction table, as the resulting table state."""

from __future__ import annotations

from pdulens.operators import maintenance as M
from pdulens.plans.report_jobs import DEFAULT_AS_OF
from pdulens.session import apply_settings, work_dir
from pdulens.sources import tables


def upsert_transactions(spark, data_dir):
    apply_settings(spark)
    return M.upserted(tables.transaction_rows(spark, data_dir), tables.transaction_writes(spark, data_dir))


def update_status(spark, data_dir):
    apply_settings(spark)
    return M.status_updated(tables.transaction_rows(spark, data_dir), tables.transaction_writes(spark, data_dir))


def retention(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 30):
    apply_settings(spark)
    return M.retained(tables.transaction_rows(spark, data_dir), as_of, days)


def transaction_table_maintenance(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 30):
    """A copy of the stored table, brought up to date with the whole write log and freed of expired rows."""
    apply_settings(spark)
    path = work_dir(spark, "transaction_table")
    M.create_table(spark, path, tables.transaction_rows(spark, data_dir))
    M.apply_maintenance(spark, path, tables.transaction_writes(spark, data_dir), as_of, days)
    return M.read_table(spark, path)
