"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also accept a `Workspace`. If omitted, the job runs once in a new scratch workspace.
"""

from emberlog.jobs.alerts.alarms import stream_active_alarms
from emberlog.jobs.alerts.corrections import stream_alert_corrections
from emberlog.jobs.alerts.critical import critical_alerts, critical_alerts_asof
from emberlog.jobs.alerts.encoded import critical_alerts_from_frames
from emberlog.jobs.alerts.maps import hot_zones, temperature_map
from emberlog.jobs.alerts.notifications import stream_alert_throttle
from emberlog.jobs.alerts.reports import (
    alert_episodes,
    alert_rates_by_model,
    threshold_what_if,
    unmatched_readings,
)
from emberlog.jobs.control import run_telemetry_jobs
from emberlog.jobs.devices.fleet import device_identity_groups, silent_devices
from emberlog.jobs.devices.tables import device_history, device_table
from emberlog.jobs.devices.updates import stream_readings_after_update
from emberlog.jobs.forwarding import forward_to_kafka
from emberlog.jobs.frames.checks import contract_impact, frame_dead_letters
from emberlog.jobs.frames.conversion import decode_archive, encode_logs
from emberlog.jobs.frames.publishing import publish_avro
from emberlog.jobs.frames.reading import (
    consume_avro_v1,
    consume_avro_v2,
    ingest_avro_latest,
    merge_producers,
)
from emberlog.jobs.frames.rollout import stream_schema_rollout
from emberlog.jobs.frames.telemetry import telemetry_jobs_from_frames
from emberlog.jobs.generators import (
    generate_devices,
    generate_sensor_readings,
    generate_telemetry,
    generate_transactions,
    generate_users,
)
from emberlog.jobs.lines.ingest import enforce_contract, json_decode, keyed_lines_ingest
from emberlog.jobs.lines.producer import stream_producer
from emberlog.jobs.lines.publishing import publish_json
from emberlog.jobs.maxima.history import (
    grace_what_if,
    late_records,
    window_max_backfill,
    window_max_updates,
)
from emberlog.jobs.maxima.stream import max_temperature
from emberlog.jobs.models.clusters import device_clusters
from emberlog.jobs.models.forecast import sales_forecast
from emberlog.jobs.models.humidity import humidity_imputation
from emberlog.jobs.models.overheating import overheat_risk
from emberlog.jobs.readings.activity import (
    stream_device_sessions,
    stream_drop_resends,
    stream_hopping_average,
)
from emberlog.jobs.readings.filters import high_temperature, low_temperature
from emberlog.jobs.readings.reports import (
    approx_active_devices,
    hottest_devices_daily,
    schema_adoption,
)
from emberlog.jobs.readings.tables import (
    cool_devices_now,
    cool_table_changes,
    last_cool_reading,
    latest_reading_by_key,
)
from emberlog.jobs.sales.changes import cdc_apply, stream_cdc_revenue
from emberlog.jobs.sales.exports import sales_incremental_export, sales_table_export
from emberlog.jobs.sales.flow import sales_end_to_end
from emberlog.jobs.sales.loading import sales_reconciliation, sales_to_table
from emberlog.jobs.sales.summaries import sales_summary, top_products
from emberlog.jobs.sensors.monitoring import sensor_alerts, stream_sensor_outages
from emberlog.jobs.sensors.series import (
    approx_sensor_quantiles,
    sensor_anomalies,
    sensor_resample,
)
from emberlog.jobs.topics.consumers import consumer_backlog, resume_scan, timed_scan
from emberlog.jobs.topics.copies import (
    compact_topics,
    lake_sink,
    mirror_topics,
    rekey_by_device,
)
from emberlog.jobs.topics.inspection import (
    approx_hot_keys,
    archive_audit,
    client_versions,
    record_log,
    split_keys,
    topic_scan,
)
from emberlog.jobs.users.loading import users_to_table, users_to_table_v2, users_upsert
from emberlog.jobs.users.registrations import latest_registrations, users_convert_time

__all__ = [
    "alert_episodes",
    "alert_rates_by_model",
    "approx_active_devices",
    "approx_hot_keys",
    "approx_sensor_quantiles",
    "archive_audit",
    "cdc_apply",
    "client_versions",
    "compact_topics",
    "consume_avro_v1",
    "consume_avro_v2",
    "consumer_backlog",
    "contract_impact",
    "cool_devices_now",
    "cool_table_changes",
    "critical_alerts",
    "critical_alerts_asof",
    "critical_alerts_from_frames",
    "decode_archive",
    "device_clusters",
    "device_history",
    "device_identity_groups",
    "device_table",
    "encode_logs",
    "enforce_contract",
    "forward_to_kafka",
    "frame_dead_letters",
    "generate_devices",
    "generate_sensor_readings",
    "generate_telemetry",
    "generate_transactions",
    "generate_users",
    "grace_what_if",
    "high_temperature",
    "hot_zones",
    "hottest_devices_daily",
    "humidity_imputation",
    "ingest_avro_latest",
    "json_decode",
    "keyed_lines_ingest",
    "lake_sink",
    "last_cool_reading",
    "late_records",
    "latest_reading_by_key",
    "latest_registrations",
    "low_temperature",
    "max_temperature",
    "merge_producers",
    "mirror_topics",
    "overheat_risk",
    "publish_avro",
    "publish_json",
    "record_log",
    "rekey_by_device",
    "resume_scan",
    "run_telemetry_jobs",
    "sales_end_to_end",
    "sales_forecast",
    "sales_incremental_export",
    "sales_reconciliation",
    "sales_summary",
    "sales_table_export",
    "sales_to_table",
    "schema_adoption",
    "sensor_alerts",
    "sensor_anomalies",
    "sensor_resample",
    "silent_devices",
    "split_keys",
    "stream_active_alarms",
    "stream_alert_corrections",
    "stream_alert_throttle",
    "stream_cdc_revenue",
    "stream_device_sessions",
    "stream_drop_resends",
    "stream_hopping_average",
    "stream_producer",
    "stream_readings_after_update",
    "stream_schema_rollout",
    "stream_sensor_outages",
    "telemetry_jobs_from_frames",
    "temperature_map",
    "threshold_what_if",
    "timed_scan",
    "top_products",
    "topic_scan",
    "unmatched_readings",
    "users_convert_time",
    "users_to_table",
    "users_to_table_v2",
    "users_upsert",
    "window_max_backfill",
    "window_max_updates",
]
