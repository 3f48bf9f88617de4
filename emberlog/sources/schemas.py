"""DDL schemas for the input tables."""

from emberlog.functions.headers import HEADERS_TYPE

_SALE = (
    "transaction_id string, product_id string, category string, quantity int, "
    "price decimal(10,2), inserted_at timestamp"
)
SCHEMAS = {
    "telemetry_log": (
        "log_offset bigint, log_partition int, record_key string, record_time timestamp, "
        f"headers {HEADERS_TYPE}, schema_version int, device_id bigint, temperature int, "
        "humidity int, read_at timestamp_ntz"
    ),
    "device_log": (
        "log_offset bigint, record_key string, record_time timestamp, device_id bigint, "
        "serial string, firmware string, model string, temperature_threshold int, "
        "latitude double, longitude double"
    ),
    "wire_records": (
        "log_offset bigint, log_partition int, topic string, record_key string, "
        f"record_time timestamp, headers {HEADERS_TYPE}, record_value binary"
    ),
    "console_lines": "line_no bigint, line_text string",
    "user_log": (
        "log_offset bigint, log_partition int, record_key string, record_time timestamp, "
        "registertime bigint, userid string, regionid string, gender string"
    ),
    "sales_transactions": _SALE,
    "transaction_log": (
        "log_offset bigint, record_key string, record_time timestamp, transaction_id string, "
        "product_id string, category string, quantity int, price float"
    ),
    "sales_changes": (
        "log_position bigint, change_time timestamp, op string, "
        f"old_row struct<{_SALE}>, new_row struct<{_SALE}>"
    ),
    "sensor_readings": "sensor_id string, read_time timestamp, temperature double, humidity double",
    "consumer_commits": (
        "commit_no bigint, group_name string, log_partition int, next_offset bigint, "
        "commit_time timestamp"
    ),
    "schema_versions": "schema_id bigint, subject string, schema_version int, definition string",
    "schema_drafts": "draft_name string, subject string, definition string",
}
