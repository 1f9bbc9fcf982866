"""Jobs over the stored transaction table and the alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pdulens.operators import reports as R
from pdulens.operators.incidents import alert_incidents
from pdulens.operators.limits import gateway_throughput_limits as throughput_against_limits
from pdulens.session import apply_settings
from pdulens.sources import tables

# Reference time of the "last hour" and retention reports when none is given:
# noon on the last full day of the sample traffic period.
DEFAULT_AS_OF = "2026-03-14 12:00:00"


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_settings(spark)
    return tables.transaction_rows(spark, data_dir)


def latency_summary(spark, data_dir): return R.latency_summary(_tx(spark, data_dir))
def count_above_mean(spark, data_dir): return R.count_above_mean(_tx(spark, data_dir))
def count_below_mean(spark, data_dir): return R.count_below_mean(_tx(spark, data_dir))
def latency_percentiles(spark, data_dir): return R.latency_percentiles(_tx(spark, data_dir))
def latency_percentiles_approx(spark, data_dir): return R.latency_percentiles_approx(_tx(spark, data_dir))
def latency_histogram(spark, data_dir): return R.latency_histogram(_tx(spark, data_dir))
def latency_per_minute(spark, data_dir): return R.latency_per_minute(_tx(spark, data_dir))
def message_rate(spark, data_dir): return R.message_rate(_tx(spark, data_dir))
def max_latency_rule(spark, data_dir): return R.max_latency_rule(_tx(spark, data_dir))
def error_rate_per_minute(spark, data_dir): return R.error_rate_per_minute(_tx(spark, data_dir))
def slowest(spark, data_dir): return R.slowest(_tx(spark, data_dir), 500.0)
def fastest(spark, data_dir): return R.fastest(_tx(spark, data_dir), 100.0)
def failed_messages(spark, data_dir): return R.failed_messages(_tx(spark, data_dir))
def latest_transactions(spark, data_dir): return R.latest_transactions(_tx(spark, data_dir))
def list_transactions(spark, data_dir): return R.list_transactions(_tx(spark, data_dir))
def latency_lookup(spark, data_dir): return R.latency_lookup(_tx(spark, data_dir))
def transaction_lookup(spark, data_dir): return R.transaction_lookup(_tx(spark, data_dir))
def latency_with_transaction(spark, data_dir): return R.latency_with_transaction(_tx(spark, data_dir))
def error_count(spark, data_dir): return R.error_count(_tx(spark, data_dir))
def count_by_source(spark, data_dir): return R.count_by_source(_tx(spark, data_dir))
def status_code_breakdown(spark, data_dir): return R.status_code_breakdown(_tx(spark, data_dir))
def transaction_validation(spark, data_dir): return R.transaction_validation(_tx(spark, data_dir))
def latency_by_connection(spark, data_dir): return R.latency_by_connection(_tx(spark, data_dir))
def daily_traffic_report(spark, data_dir): return R.daily_traffic_report(_tx(spark, data_dir))
def gateway_hourly_percentiles(spark, data_dir): return R.gateway_hourly_percentiles(_tx(spark, data_dir))
def top_senders(spark, data_dir): return R.top_senders(_tx(spark, data_dir))
def connection_peak_rate(spark, data_dir): return R.connection_peak_rate(_tx(spark, data_dir))
def distinct_destinations_approx(spark, data_dir): return R.distinct_destinations_approx(_tx(spark, data_dir))
def connection_sessions(spark, data_dir): return R.connection_sessions(_tx(spark, data_dir))
def latency_baseline_anomalies(spark, data_dir): return R.latency_baseline_anomalies(_tx(spark, data_dir))


def count_last_hour(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return R.count_last_hour(_tx(spark, data_dir), as_of)


def max_latency_last_hour(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return R.max_latency_last_hour(_tx(spark, data_dir), as_of)


def latest_alerts(spark, data_dir):
    apply_settings(spark)
    return R.latest_alerts(tables.alert_rows(spark, data_dir))


def alert_counts_by_day(spark, data_dir):
    apply_settings(spark)
    return R.alert_counts_by_day(tables.alert_rows(spark, data_dir))


def burst_alerts(spark, data_dir):
    from pdulens.operators.alerts import burst_alerts as run
    return run(_tx(spark, data_dir))


def burst_alerts_by_gateway(spark, data_dir):
    from pdulens.operators.alerts import burst_alerts as run
    return run(_tx(spark, data_dir), by_gateway=True)


def gateway_status_breakdown(spark, data_dir):
    return R.gateway_status_breakdown(_tx(spark, data_dir))


def connection_window_occupancy(spark, data_dir):
    return R.connection_window_occupancy(_tx(spark, data_dir))


def gateway_throughput_limits(spark, data_dir):
    """Submits per gateway and minute, and the seconds above the configured limit."""
    return throughput_against_limits(_tx(spark, data_dir), tables.throughput_limits(spark, data_dir))


def alert_incident_report(spark, data_dir):
    """Stored alerts grouped into incidents, with the slow traffic behind each."""
    return alert_incidents(tables.alert_rows(spark, data_dir), _tx(spark, data_dir))
