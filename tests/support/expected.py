"""Expected job results, computed from SQL definitions or, where SQL is insufficient, in plain Python.

Columns with implementation-defined values are excluded; their properties are tested separately.
"""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np
import pyarrow.parquet as pq

from emberlog.jobs.catalog import load_sql_definitions
from emberlog.sources.schemas import SCHEMAS
from tests.support.plain_avro import branches, frame, read_frame
from tests.support.tables import assert_same_rows, read_rows

TELEMETRY_TOPIC = "temperature-telemetry"
POSITION_COLUMNS = ("log_partition", "log_offset")
EPOCH = datetime(1970, 1, 1)
# Decoded log table -> (topic, column that is null for tombstones).
LOGS = {
    "telemetry_log": (TELEMETRY_TOPIC, "temperature"),
    "device_log": ("devices", "temperature_threshold"),
    "user_log": ("users", "userid"),
    "transaction_log": ("_transactions", "transaction_id"),
}
REFERENCE_IMPLEMENTATIONS = {}
UNCHECKED_COLUMNS = {
    "publish_avro": ["target_partition"],
    "publish_json": ["target_partition"],
    "rekey_by_device": ["target_partition"],
    "sales_incremental_export": ["poll_no"],
    "sensor_alerts": ["document_id"],
    "stream_producer": ["target_partition", "target_offset"],
}


def query(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if name in sql:
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{name}.parquet")
                ).create(name)
        return connection.sql(sql).to_arrow_table()


def expected_rows(job_name, data_dir):
    if job_name in REFERENCE_IMPLEMENTATIONS:
        return list(REFERENCE_IMPLEMENTATIONS[job_name](data_dir))
    return query(data_dir, load_sql_definitions()[job_name]).to_pylist()


def assert_expected_result(rows, job_name, data_dir):
    assert_same_rows(
        rows, expected_rows(job_name, data_dir), UNCHECKED_COLUMNS.get(job_name, ())
    )


def jobs_with_expected_results():
    """Return the names of the jobs supported by `expected_rows`."""
    return sorted([*load_sql_definitions(), *REFERENCE_IMPLEMENTATIONS])


def brute_force(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def select_fields(row, *names):
    return {name: row.get(name) for name in names}


def is_int32(value):
    return type(value) is int and -(2**31) <= value < 2**31


def to_millis(timestamp):
    return (timestamp.replace(tzinfo=None) - EPOCH) // timedelta(milliseconds=1)


def from_millis(millis):
    valid_range = range(to_millis(datetime(1000, 1, 1)), to_millis(datetime.max) + 1)
    return (
        EPOCH + timedelta(milliseconds=millis)
        if millis is not None and millis in valid_range
        else None
    )


def schema_fields(schema_row):
    return json.loads(schema_row["definition"])["fields"]


def read_schema_versions(data_dir, topic):
    rows = read_rows(data_dir, "schema_versions")
    return {
        row["schema_version"]: row for row in rows if row["subject"] == f"{topic}-value"
    }


def read_latest_schema(data_dir, topic):
    return max(read_schema_versions(data_dir, topic).items())[1]


def read_decoded_archive(data_dir, topic=None):
    """Yield deduplicated archive records in offset order, with values decoded by `read_frame`."""
    registry = read_rows(data_dir, "schema_versions")
    rows = read_rows(data_dir, "wire_records")
    deduplicated = {
        (row["log_offset"], row["log_partition"], row["topic"]): row for row in rows
    }
    for _, row in sorted(deduplicated.items()):
        if topic in (None, row["topic"]):
            value = row["record_value"]
            yield (
                row
                if value is None
                else row | read_frame(value, row["topic"], registry)
            )


def read_valid_frames(data_dir, topic=None):
    return [row for row in read_decoded_archive(data_dir, topic) if "payload" in row]


def flat(row):
    payload = row.get("payload", {})
    return row | payload | {"device_id": payload.get("id")}


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@brute_force
def json_decode(data_dir):
    for row in read_rows(data_dir, "console_lines"):
        key, separator, text = row["line_text"].partition(",")
        if separator:
            parsed = parse_json_object(text)
            int_fields = {
                name: value for name, value in (parsed or {}).items() if is_int32(value)
            }
            yield {
                "line_no": row["line_no"],
                "record_key": key,
                "device_id": int_fields.get("id"),
            } | {
                **select_fields(int_fields, "temperature", "humidity"),
                "corrupt_text": text if parsed is None else None,
            }


@brute_force
def enforce_contract(data_dir):
    for row in read_rows(data_dir, "console_lines"):
        _, separator, text = row["line_text"].partition(",")
        parsed, errors = parse_json_object(text), []
        if parsed is None:
            errors.append("not_object" if separator else "no_separator")
        for name in () if errors else ("id", "temperature", "humidity"):
            if parsed.get(name) is None:
                errors += [] if name == "humidity" else [f"missing:{name}"]
            elif not is_int32(parsed[name]):
                errors.append(f"type:{name}")
        yield {
            "line_no": row["line_no"],
            "accepted": not errors,
            "errors": ",".join(errors),
        }


@brute_force
def publish_json(data_dir):
    for row in read_rows(data_dir, "telemetry_log"):
        if None not in (row["device_id"], row["temperature"]):
            text = json.dumps(
                {"id": row["device_id"]} | select_fields(row, "temperature"),
                separators=(", ", ":"),
            )
            record = {
                "record_key": str(row["device_id"]),
                "record_value": text,
                "client": "java",
            }
            yield select_fields(row, *POSITION_COLUMNS) | record


@brute_force
def publish_avro(data_dir):
    versions = read_schema_versions(data_dir, TELEMETRY_TOPIC)
    for row in read_rows(data_dir, "telemetry_log"):
        writer_schema = versions.get(row["schema_version"])
        if (
            writer_schema
            and row["temperature"] is not None
            and is_int32(row["device_id"])
        ):
            values = row | {
                "id": row["device_id"],
                "read_at": row["read_at"] and to_millis(row["read_at"]),
            }
            fields = schema_fields(writer_schema)
            value = frame(
                writer_schema["schema_id"],
                fields,
                [values[field["name"]] for field in fields],
            )
            yield select_fields(row, *POSITION_COLUMNS) | {
                "record_key": str(row["device_id"]),
                "record_value": value,
            }


@brute_force
def consume_avro_v1(data_dir):
    for row in read_valid_frames(data_dir, TELEMETRY_TOPIC):
        yield select_fields(
            flat(row), *POSITION_COLUMNS, "record_key", "device_id", "temperature"
        )


@brute_force
def consume_avro_v2(data_dir):
    for row in read_valid_frames(data_dir, TELEMETRY_TOPIC):
        yield select_fields(
            flat(row),
            *POSITION_COLUMNS,
            "record_key",
            "device_id",
            "temperature",
            "humidity",
        )


@brute_force
def ingest_avro_latest(data_dir):
    for row in map(flat, read_decoded_archive(data_dir, TELEMETRY_TOPIC)):
        if "reason" not in row:
            yield {
                **select_fields(
                    row,
                    *POSITION_COLUMNS,
                    "record_key",
                    "record_time",
                    "device_id",
                    "temperature",
                    "humidity",
                ),
                "writer_version": row.get("writer", {}).get("schema_version"),
                "read_at": from_millis(row.get("read_at")),
            }


@brute_force
def frame_dead_letters(data_dir):
    for row in read_decoded_archive(data_dir):
        if "reason" in row:
            yield select_fields(
                row,
                "topic",
                *POSITION_COLUMNS,
                "record_key",
                "record_value",
                "frame_schema_id",
                "reason",
            )


@brute_force
def merge_producers(data_dir):
    rows_by_origin = {
        "log": read_rows(data_dir, "telemetry_log"),
        "frame": map(flat, read_valid_frames(data_dir, TELEMETRY_TOPIC)),
        "line": json_decode(data_dir),
    }
    for origin, rows in rows_by_origin.items():
        for row in rows:
            if None not in (row["device_id"], row["temperature"]):
                values = select_fields(
                    row,
                    "record_key",
                    "record_time",
                    "device_id",
                    "temperature",
                    "humidity",
                )
                yield {"origin": origin} | values


@brute_force
def contract_impact(data_dir):
    def is_compatible(writer_type, reader_field):
        numeric_types = ["int", "long", "float", "double"]
        promotions = (
            numeric_types[numeric_types.index(writer_type) :]
            if writer_type in numeric_types
            else [writer_type]
        )
        return bool(
            set(
                ["string", "bytes"]
                if writer_type in ("string", "bytes")
                else promotions
            )
            & set(branches(reader_field))
        )

    frames = read_valid_frames(data_dir)
    for draft in read_rows(data_dir, "schema_drafts"):
        for writer_schema in read_schema_versions(
            data_dir, draft["subject"].removesuffix("-value")
        ).values():
            writer_types = {
                field["name"]: branches(field) for field in schema_fields(writer_schema)
            }
            missing = [
                f["name"]
                for f in schema_fields(draft)
                if f["name"] not in writer_types and "default" not in f
            ]
            mismatches = [
                (field["name"], writer_type)
                for field in schema_fields(draft)
                for writer_type in writer_types.get(field["name"], [])
                if not is_compatible(writer_type, field)
            ]
            stored_records = [
                row["payload"] for row in frames if row["writer"] == writer_schema
            ]
            unreadable_records = [
                record
                for record in stored_records
                if missing
                or any(
                    (record[name] is None) == (writer_type == "null")
                    for name, writer_type in mismatches
                )
            ]
            yield {
                "draft_name": draft["draft_name"],
                "schema_version": writer_schema["schema_version"],
                "stored_records": len(stored_records),
                "unreadable_records": len(unreadable_records),
                "missing_fields": ",".join(missing),
                "mismatched_fields": ",".join(dict(mismatches)),
            }


@brute_force
def route_tables(data_dir):
    payloads_by_topic = defaultdict(list)
    for row in read_valid_frames(data_dir):
        payloads_by_topic[row["topic"]].append(row["payload"])
    for topic, records in payloads_by_topic.items():
        for column_no, field in enumerate(
            schema_fields(read_latest_schema(data_dir, topic)), start=1
        ):
            values = [
                record.get(field["name"], field.get("default")) for record in records
            ]
            column = {
                "table_name": f"{topic}_v2",
                "column_name": field["name"],
                "column_no": column_no,
            }
            yield column | {"row_count": len(values), "null_count": values.count(None)}


@brute_force
def telemetry_table_evolve(data_dir):
    for row in read_rows(data_dir, "telemetry_log"):
        if row["schema_version"] in (1, 2, 3) and None not in (
            row["device_id"],
            row["temperature"],
        ):
            yield select_fields(row, *POSITION_COLUMNS, "device_id", "temperature") | {
                "humidity": row["humidity"] if row["schema_version"] >= 2 else None,
                "read_at": row["read_at"] if row["schema_version"] >= 3 else None,
            }


@brute_force
def users_to_table_v2(data_dir):
    for row in read_valid_frames(data_dir, "users"):
        if registered_at := from_millis(row["payload"]["registertime"]):
            yield row["payload"] | {"registertime": registered_at.replace(tzinfo=UTC)}


@brute_force
def critical_alerts_from_frames(data_dir):
    changes = [
        flat(row)
        for row in read_decoded_archive(data_dir, "devices")
        if "reason" not in row
    ]
    thresholds = {
        row["record_key"]: row.get("temperature_threshold") for row in changes
    } | {None: None}
    writer_schema = read_latest_schema(
        data_dir, f"{TELEMETRY_TOPIC}-critical-temperature"
    )
    for row in map(flat, read_valid_frames(data_dir, TELEMETRY_TOPIC)):
        threshold = thresholds.get(row["record_key"])
        if (
            threshold is not None
            and 0 < (excess := row["temperature"] - threshold) < 2**31
        ):
            level = "HIGH" if excess >= 5 else "WARNING"
            values = [
                row["id"],
                row["temperature"],
                threshold,
                excess,
                level,
                to_millis(row["record_time"]),
            ]
            value = frame(
                writer_schema["schema_id"], schema_fields(writer_schema), values
            )
            yield select_fields(row, *POSITION_COLUMNS, "record_key") | {
                "alert_level": level,
                "record_value": value,
            }


@brute_force
def sales_end_to_end(data_dir):
    sales = {}
    for row in map(flat, read_valid_frames(data_dir, "_transactions")):
        lengths_valid = (
            max(len(row["transaction_id"]), len(row["product_id"])) <= 50
            and len(row["category"]) <= 100
        )
        if lengths_valid and abs(row["price"]) < 1e8:
            sales.setdefault(
                (row["transaction_id"], row["record_time"].replace(microsecond=0)), row
            )
    hourly_totals = defaultdict(Counter)
    for (_, sale_time), sale in sales.items():
        revenue = sale["quantity"] * Decimal(sale["price"]).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        totals = hourly_totals[sale["category"], sale_time.replace(minute=0, second=0)]
        totals.update(sale_count=1, units=sale["quantity"], revenue=revenue)
    for (category, hour_start), totals in hourly_totals.items():
        yield {"category": category, "hour_start": hour_start, **totals}


@brute_force
def sales_incremental_export(data_dir):
    return [
        row | {"record_key": row["transaction_id"]}
        for row in read_rows(data_dir, "sales_transactions")
    ]


@brute_force
def rekey_by_device(data_dir):
    rows = read_rows(data_dir, "telemetry_log")
    key_counts = Counter()
    for row in sorted(
        rows,
        key=lambda row: (row["record_time"], row["log_partition"], row["log_offset"]),
    ):
        key = row["record_key"] if row["device_id"] is None else str(row["device_id"])
        if key is not None:
            key_counts[key] += 1
            rekeyed = {
                "new_key": key,
                "key_changed": key != row["record_key"],
                "key_seq": key_counts[key],
            }
            yield select_fields(row, *POSITION_COLUMNS) | rekeyed


@brute_force
def timed_scan(data_dir):
    for row in read_rows(data_dir, "telemetry_log"):
        yield select_fields(
            row,
            *POSITION_COLUMNS,
            "record_key",
            "record_time",
            "device_id",
            "temperature",
        )


@brute_force
def run_telemetry_jobs(data_dir):
    records_read = len(read_rows(data_dir, "telemetry_log"))
    reference_jobs = {
        "high": "high_temperature",
        "low": "low_temperature",
        "max": "window_max_updates",
        "critical": "critical_alerts",
    }
    for name, job in reference_jobs.items():
        yield {
            "job_name": name,
            "records_read": records_read,
            "records_matched": len(expected_rows(job, data_dir)),
        }


@brute_force
def sensor_alerts(data_dir):
    alerts = {}
    for row in read_rows(data_dir, "sensor_readings"):
        for metric, low, high in (("temperature", 0.0, 35.0), ("humidity", 20.0, 90.0)):
            value = row[metric]
            if value is not None and math.isfinite(value) and not low <= value <= high:
                alert = select_fields(row, "sensor_id", "read_time") | {
                    "metric": metric,
                    "measured": value,
                }
                side, limit = ("LOW", low) if value < low else ("HIGH", high)
                alerts[tuple(alert.values())] = alert | {
                    "side": side,
                    "limit_value": limit,
                }
    return alerts.values()


@brute_force
def sensor_anomalies(data_dir):
    series_by_sensor = defaultdict(set)
    for row in read_rows(data_dir, "sensor_readings"):
        if row["temperature"] is not None and math.isfinite(row["temperature"]):
            series_by_sensor[row["sensor_id"]].add(
                (row["read_time"], row["temperature"])
            )
    for sensor_id, points in series_by_sensor.items():
        times, values = zip(*points, strict=True)
        if len({time.hour for time in times}) < 8:
            continue
        since_midnight = [
            time - time.replace(hour=0, minute=0, second=0, microsecond=0)
            for time in times
        ]
        angles = np.array(
            [math.tau * (elapsed / timedelta(days=1)) for elapsed in since_midnight]
        )
        design_matrix = np.column_stack(
            [np.ones(len(angles)), np.sin(angles), np.cos(angles)]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, values)[0]
        rms = math.sqrt(np.mean((values - fitted) ** 2))
        for time, value, expected in zip(times, values, fitted.tolist(), strict=True):
            if abs(value - expected) > max(3 * rms, 1):
                reading = {
                    "sensor_id": sensor_id,
                    "read_time": time,
                    "temperature": value,
                }
                yield reading | {"expected": expected, "residual_rms": rms}


@brute_force
def encode_logs(data_dir):
    for table, (topic, value_column) in list(LOGS.items())[1:]:
        writer_schema = read_latest_schema(data_dir, topic)
        for row in read_rows(data_dir, table):
            record = {"topic": topic, "log_partition": row.get("log_partition", 0)}
            record |= select_fields(
                row, "log_offset", "record_key", "record_time", "record_value"
            )
            values = [
                row.get(field["name"], row.get("device_id"))
                for field in schema_fields(writer_schema)
            ]
            in_range = is_int32(row.get("device_id", 0)) and from_millis(
                row.get("registertime", 0)
            )
            if row[value_column] is None:
                yield record
            elif None not in values and in_range:
                yield record | {
                    "record_value": frame(
                        writer_schema["schema_id"], schema_fields(writer_schema), values
                    )
                }


@brute_force
def decode_archive(data_dir):
    for table, (topic, _) in LOGS.items():
        records = [
            row for row in read_decoded_archive(data_dir, topic) if "reason" not in row
        ]
        yield {
            "table_name": table,
            "records": len(records),
            "tombstones": sum(row["record_value"] is None for row in records),
            "last_time": max((row["record_time"] for row in records), default=None),
        }


@brute_force
def stream_producer(data_dir):
    writer_schema = read_schema_versions(data_dir, TELEMETRY_TOPIC)[2]
    accepted_lines = {
        row["line_no"] for row in enforce_contract(data_dir) if row["accepted"]
    }
    for row in json_decode(data_dir):
        if row["line_no"] in accepted_lines:
            values = [row["device_id"], row["temperature"], row["humidity"]]
            value = frame(
                writer_schema["schema_id"], schema_fields(writer_schema), values
            )
            yield {
                "line_no": row["line_no"],
                "record_key": str(row["device_id"]),
                "record_value": value,
            }


@brute_force
def stream_schema_rollout(data_dir, was_held=lambda row: False):
    rows_by_version = defaultdict(list)
    for row in read_valid_frames(data_dir):
        rows_by_version[row["topic"], row["writer"]["schema_version"]].append(row)
    for (topic, version), rows in rows_by_version.items():
        times = [row["record_time"] for row in rows]
        recovered_count = sum(map(was_held, rows))
        counts = {
            "on_arrival": len(rows) - recovered_count,
            "recovered": recovered_count,
        }
        yield {
            "topic": topic,
            "schema_version": version,
            **counts,
            "first_time": min(times),
            "last_time": max(times),
        }


@brute_force
def telemetry_jobs_from_frames(data_dir):
    writer_schema = read_schema_versions(data_dir, TELEMETRY_TOPIC)[1]
    stream_times = {}
    maxima = defaultdict(int)
    for row in map(flat, read_valid_frames(data_dir, TELEMETRY_TOPIC)):
        key = row["record_key"]
        time = row["record_time"]
        temperature = row["temperature"]
        if temperature >= 30 or key is not None:
            value = frame(
                writer_schema["schema_id"],
                schema_fields(writer_schema),
                [row["id"], temperature],
            )
            record = select_fields(
                row, *POSITION_COLUMNS, "record_key", "record_time"
            ) | {"record_value": value}
            yield {"job_name": "high" if temperature >= 30 else "low", **record}
        if key is not None:
            window_start = time.replace(second=0, microsecond=0)
            stream_time = stream_times.get(row["log_partition"], time)
            if window_start + timedelta(hours=24) > stream_time:
                maxima[key, window_start] = max(maxima[key, window_start], temperature)
            stream_times[row["log_partition"]] = max(stream_time, time)
    for (key, window_start), maximum in maxima.items():
        record = {
            "record_key": key,
            "record_time": window_start,
            "record_value": str(maximum).encode(),
        }
        yield {"job_name": "max", **dict.fromkeys(POSITION_COLUMNS), **record}
