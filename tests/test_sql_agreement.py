"""Each query equals its SQL statement run by DuckDB over the same tables."""

import os

import pytest

from pdulens.operators import alerts, decode, delivery, incidents, limits, maintenance, pairing, reassembly, reports
from pdulens.plans import packet_jobs, report_jobs, table_jobs
from tests.frames import duck, same_rows

CASES = {
    "decode_headers": (packet_jobs.decode_headers, decode.DECODE_HEADERS_SQL),
    "submit_requests": (packet_jobs.submit_requests, decode.SUBMIT_REQUESTS_SQL),
    "submit_responses": (packet_jobs.submit_responses, decode.SUBMIT_RESPONSES_SQL),
    "deliver_requests": (packet_jobs.deliver_requests, decode.DELIVER_REQUESTS_SQL),
    "deliver_responses": (packet_jobs.deliver_responses, decode.DELIVER_RESPONSES_SQL),
    "tcp_payload_filter": (packet_jobs.tcp_payload_filter, decode.TCP_PAYLOAD_FILTER_SQL),
    "port_filter": (packet_jobs.port_filter, decode.PORT_FILTER_SQL),
    "valid_pdu_filter": (packet_jobs.valid_pdu_filter, decode.VALID_PDU_FILTER_SQL),
    "traffic_mix": (packet_jobs.traffic_mix, decode.TRAFFIC_MIX_SQL),
    "packet_lookup": (packet_jobs.packet_lookup, decode.PACKET_LOOKUP_SQL),
    "packed_payloads": (packet_jobs.packed_payloads, decode.PACKED_PAYLOADS_SQL),
    "retransmitted_packets": (packet_jobs.retransmitted_packets, decode.RETRANSMITTED_PACKETS_SQL),
    "reassembled_pdus": (packet_jobs.reassembled_pdus, reassembly.REASSEMBLED_PDUS_SQL),
    "message_delivery_trace": (packet_jobs.message_delivery_trace, delivery.MESSAGE_DELIVERY_TRACE_SQL),
    "delivery_rate_report": (packet_jobs.delivery_rate_report, delivery.DELIVERY_RATE_REPORT_SQL),
    "gateway_throughput_limits": (report_jobs.gateway_throughput_limits, limits.GATEWAY_THROUGHPUT_LIMITS_SQL),
    "alert_incident_report": (report_jobs.alert_incident_report, incidents.ALERT_INCIDENT_REPORT_SQL),
    "capture_gaps": (packet_jobs.capture_gaps, decode.CAPTURE_GAPS_SQL),
    "packet_latency_per_minute": (packet_jobs.packet_latency_per_minute, pairing.PACKET_LATENCY_PER_MINUTE_SQL),
    "unanswered_requests": (packet_jobs.unanswered_requests, pairing.UNANSWERED_REQUESTS_SQL),
    "orphan_responses": (packet_jobs.orphan_responses, pairing.ORPHAN_RESPONSES_SQL),
    "duplicate_responses": (packet_jobs.duplicate_responses, pairing.DUPLICATE_RESPONSES_SQL),
    "sequence_reuse": (packet_jobs.sequence_reuse, pairing.SEQUENCE_REUSE_SQL),
    "correlate_by_sequence": (packet_jobs.correlate_by_sequence, pairing.CORRELATE_BY_SEQUENCE_SQL),
    "sequence_span": (packet_jobs.sequence_span, pairing.SEQUENCE_SPAN_SQL),
    "latency_summary": (report_jobs.latency_summary, reports.LATENCY_SUMMARY_SQL),
    "count_above_mean": (report_jobs.count_above_mean, reports.COUNT_ABOVE_MEAN_SQL),
    "count_below_mean": (report_jobs.count_below_mean, reports.COUNT_BELOW_MEAN_SQL),
    "latency_percentiles": (report_jobs.latency_percentiles, reports.LATENCY_PERCENTILES_SQL),
    "latency_histogram": (report_jobs.latency_histogram, reports.LATENCY_HISTOGRAM_SQL),
    "latency_per_minute": (report_jobs.latency_per_minute, reports.LATENCY_PER_MINUTE_SQL),
    "count_last_hour": (report_jobs.count_last_hour, reports.COUNT_LAST_HOUR_SQL),
    "max_latency_last_hour": (report_jobs.max_latency_last_hour, reports.MAX_LATENCY_LAST_HOUR_SQL),
    "message_rate": (report_jobs.message_rate, reports.MESSAGE_RATE_SQL),
    "max_latency_rule": (report_jobs.max_latency_rule, reports.MAX_LATENCY_RULE_SQL),
    "error_rate_per_minute": (report_jobs.error_rate_per_minute, reports.ERROR_RATE_PER_MINUTE_SQL),
    "slowest": (report_jobs.slowest, reports.SLOWEST_SQL),
    "fastest": (report_jobs.fastest, reports.FASTEST_SQL),
    "failed_messages": (report_jobs.failed_messages, reports.FAILED_MESSAGES_SQL),
    "latest_transactions": (report_jobs.latest_transactions, reports.LATEST_TRANSACTIONS_SQL),
    "list_transactions": (report_jobs.list_transactions, reports.LIST_TRANSACTIONS_SQL),
    "latency_lookup": (report_jobs.latency_lookup, reports.LATENCY_LOOKUP_SQL),
    "transaction_lookup": (report_jobs.transaction_lookup, reports.TRANSACTION_LOOKUP_SQL),
    "latency_with_transaction": (report_jobs.latency_with_transaction, reports.LATENCY_WITH_TRANSACTION_SQL),
    "error_count": (report_jobs.error_count, reports.ERROR_COUNT_SQL),
    "count_by_source": (report_jobs.count_by_source, reports.COUNT_BY_SOURCE_SQL),
    "status_code_breakdown": (report_jobs.status_code_breakdown, reports.STATUS_CODE_BREAKDOWN_SQL),
    "transaction_validation": (report_jobs.transaction_validation, reports.TRANSACTION_VALIDATION_SQL),
    "latency_by_connection": (report_jobs.latency_by_connection, reports.LATENCY_BY_CONNECTION_SQL),
    "daily_traffic_report": (report_jobs.daily_traffic_report, reports.DAILY_TRAFFIC_REPORT_SQL),
    "gateway_hourly_percentiles": (report_jobs.gateway_hourly_percentiles, reports.GATEWAY_HOURLY_PERCENTILES_SQL),
    "top_senders": (report_jobs.top_senders, reports.TOP_SENDERS_SQL),
    "connection_peak_rate": (report_jobs.connection_peak_rate, reports.CONNECTION_PEAK_RATE_SQL),
    "connection_sessions": (report_jobs.connection_sessions, reports.CONNECTION_SESSIONS_SQL),
    "latency_baseline_anomalies": (report_jobs.latency_baseline_anomalies, reports.LATENCY_BASELINE_ANOMALIES_SQL),
    "gateway_status_breakdown": (report_jobs.gateway_status_breakdown, reports.GATEWAY_STATUS_BREAKDOWN_SQL),
    "connection_window_occupancy": (report_jobs.connection_window_occupancy,
                                    reports.CONNECTION_WINDOW_OCCUPANCY_SQL),
    "latest_alerts": (report_jobs.latest_alerts, reports.LATEST_ALERTS_SQL),
    "alert_counts_by_day": (report_jobs.alert_counts_by_day, reports.ALERT_COUNTS_BY_DAY_SQL),
    "upsert_transactions": (table_jobs.upsert_transactions, maintenance.UPSERT_TRANSACTIONS_SQL),
    "update_status": (table_jobs.update_status, maintenance.UPDATE_STATUS_SQL),
    "transaction_table_maintenance": (table_jobs.transaction_table_maintenance, maintenance.TRANSACTION_TABLE_MAINTENANCE_SQL),
    "retention": (table_jobs.retention, maintenance.RETENTION_SQL),
    "burst_alerts": (report_jobs.burst_alerts, alerts.BURST_ALERTS_SQL),
    "burst_alerts_by_gateway": (report_jobs.burst_alerts_by_gateway, alerts.BURST_ALERTS_BY_GATEWAY_SQL),
}

ORDERED = {"latency_per_minute", "message_rate", "error_rate_per_minute", "slowest", "fastest",
           "failed_messages", "latest_transactions", "list_transactions", "latest_alerts",
           "packet_latency_per_minute"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir, sql)
    ok, msg = same_rows(got, want, ordered=name in ORDERED)
    assert ok, msg
