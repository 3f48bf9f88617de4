"""Small synthetic dataset covering the edge cases that can occur in the input tables.

One hot key accounts for a third of each log. Timestamps include ties, window boundaries and
out-of-order values, and span both the Unix epoch and a daylight saving transition. Offsets exceed
32 bits, numeric values reach their type limits, and frames and JSON lines are deliberately corrupted.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support.plain_avro import frame, encode_varint

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
START = datetime(2025, 3, 7, tzinfo=UTC)
EDGE_CASE_KEYS = [
    "07",
    " 7",
    "",
    "é",
    "\N{THERMOMETER}",
    "\N{FULLWIDTH DIGIT SEVEN}",
    None,
]
KEYS = ["7"] * 9 + ["1", "2", "3", "10", "11", "12", *EDGE_CASE_KEYS]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, None]


def _field(name, avro_type, **attributes):
    return {"name": name, "type": avro_type, **attributes}


def _time_type(logical_type):
    return {"type": "long", "logicalType": logical_type}


def _string_fields(*names):
    return [_field(name, "string") for name in names]


_TELEMETRY_V1_FIELDS = [_field("id", "int"), _field("temperature", "int")]
_TELEMETRY_V2_FIELDS = [
    *_TELEMETRY_V1_FIELDS,
    _field("humidity", ["null", "int"], default=None),
]
_TELEMETRY_V3_FIELDS = [
    *_TELEMETRY_V2_FIELDS,
    _field("read_at", ["null", _time_type("local-timestamp-millis")], default=None),
]
_DEVICE_FIELDS = [
    _TELEMETRY_V1_FIELDS[0],
    *_string_fields("serial", "firmware", "model"),
    _field("temperature_threshold", "int"),
]
_USER_FIELDS = _string_fields("userid", "regionid", "gender")
_SALE_FIELDS = [
    *_string_fields("transaction_id", "product_id", "category"),
    _field("quantity", "int"),
]
_ALERT_FIELDS = [
    *_TELEMETRY_V1_FIELDS,
    _field("temperature_threshold", "int"),
    _field("excess", "int"),
    *_string_fields("alert_level"),
]
# Schema ID -> (topic, version, fields).
REGISTERED_SCHEMAS = {
    1: ("temperature-telemetry", 1, _TELEMETRY_V1_FIELDS),
    2: ("temperature-telemetry", 2, _TELEMETRY_V2_FIELDS),
    2**32 - 1: ("temperature-telemetry", 3, _TELEMETRY_V3_FIELDS),
    4: (
        "devices",
        1,
        [*_DEVICE_FIELDS, _field("latitude", "double"), _field("longitude", "double")],
    ),
    6: ("users", 1, [_field("registertime", "long"), *_USER_FIELDS]),
    5: (
        "users",
        2,
        [_field("registertime", _time_type("timestamp-millis")), *_USER_FIELDS],
    ),
    0: ("_transactions", 1, [*_SALE_FIELDS, _field("price", "float")]),
    300: (
        "temperature-telemetry-critical-temperature",
        1,
        [
            *_ALERT_FIELDS,
            _field("alert_timestamp", _time_type("local-timestamp-millis")),
        ],
    ),
    9: (
        "doors/open",
        1,
        [
            _field("open", "boolean"),
            _field("tag", ["bytes", "null"]),
            _field("n", "int"),
        ],
    ),
    10: (
        "doors/open",
        2,
        [
            _field("n", "double"),
            _field("site", "string", default="x"),
            _field("floor", "int"),
        ],
    ),
}
DRAFT_SCHEMAS = {
    "required": (
        "temperature-telemetry",
        [*_TELEMETRY_V1_FIELDS, _field("humidity", "int")],
    ),
    "defaulted": (
        "temperature-telemetry",
        [_field("read_at", "long", default=0), _field("id", "float")],
    ),
    "retyped": (
        "temperature-telemetry",
        [_field("humidity", ["null", "string"], default=None)],
    ),
    "inner default": (
        "devices",
        [_field("owner", {"type": "string", "default": ""}), _field("ID", "int")],
    ),
    "narrowed": ("users", [_field("userid", "bytes"), _field("registertime", "int")]),
    "orphan": ("nowhere", _TELEMETRY_V1_FIELDS),
}


def schema_json(fields):
    return json.dumps({"type": "record", "name": "Record", "fields": fields})


def registry_rows(schemas=None):
    return [
        {"schema_id": schema_id, "subject": f"{topic}-value", "schema_version": version}
        | {"definition": schema_json(fields)}
        for schema_id, (topic, version, fields) in (
            schemas or REGISTERED_SCHEMAS
        ).items()
    ]


def generate_edge_case_tables(seed=1):
    """Generate all input tables, keyed by name, with the rows of each log in offset order."""
    generator = _TableGenerator(seed)
    sales = list(
        {
            (row["transaction_id"], row["inserted_at"]): row
            for row in generator.sales(200)
        }.values()
    )
    tables = {
        "telemetry_log": generator.telemetry_log(),
        "device_log": generator.device_log(),
        "wire_records": generator.wire_records(),
        "console_lines": [
            {"line_no": 3 * i, "line_text": generator.line()} for i in range(400)
        ],
        "user_log": generator.user_log(),
        "sales_transactions": sales,
        "transaction_log": generator.transaction_log(sales),
        "sales_changes": generator.sales_changes(sales),
        "sensor_readings": generator.sensor_readings(),
        "consumer_commits": generator.consumer_commits(),
        "schema_versions": registry_rows(),
        "schema_drafts": [
            {
                "draft_name": name,
                "subject": f"{topic}-value",
                "definition": schema_json(fields),
            }
            for name, (topic, fields) in DRAFT_SCHEMAS.items()
        ],
    }
    return {name: list(rows) for name, rows in tables.items()}


class _TableGenerator(random.Random):
    def rarely(self, default, edge_cases, probability=0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def log(self, num_records, partitions):
        """Yield partitions, offsets, keys and timestamps for bursts of records over several days."""
        offsets = {
            partition: partition * (2**32 - 20_000) for partition in range(partitions)
        }
        arrival_time = START
        for _ in range(num_records):
            partition = self.randrange(partitions)
            offsets[partition] += self.rarely(1, [2, 40_000])
            arrival_time += timedelta(
                seconds=self.rarely(
                    self.choice([0, 0, 20, 60, 300]), [3600, 28_800], 0.03
                )
            )
            delay = self.rarely(
                0, [1e-6, 0.001, 60, 660, 3600, 86_340, 86_400, 200_000], 0.2
            )
            event_time = self.rarely(
                arrival_time - timedelta(seconds=delay), [self.around_1970()], 0.01
            )
            position = {"log_partition": partition, "log_offset": offsets[partition]}
            yield position | {
                "record_key": self.choice(KEYS),
                "record_time": event_time,
            }

    def around_1970(self):
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            microseconds=self.randint(-(10**8), 10**8)
        )

    def temperature(self):
        return self.rarely(self.randint(24, 42), [-127, -5, 0, 255, INT_MIN, INT_MAX])

    def millis(self):
        edge_cases = [0, -1, 1_748_822_400, -30_610_224_000_000, 253_402_300_799_999]
        out_of_range = [-30_610_224_000_001, 253_402_300_800_000, 2**63 - 1, -(2**63)]
        return self.rarely(
            1_741_487_400_000 + self.randrange(5) * 37, edge_cases + out_of_range, 0.12
        )

    def text(self, *choices):
        return self.rarely(
            self.choice(choices),
            ["", " a", "A", "ñ" * 50, "\U0001f33e" * 51, "x" * 101],
        )

    def price(self):
        edge_cases = [
            0.125,
            -0.125,
            1.005,
            19.999,
            0.0,
            99_999_992.0,
            1e8,
            3e38,
            *EDGE_CASE_NUMBERS[:3],
        ]
        return self.rarely(self.randrange(2000) / 100, edge_cases, 0.3)

    def telemetry_log(self):
        read_times = [
            datetime(2025, 3, 9, 2, 30, 0, 1500),
            self.around_1970().replace(tzinfo=None),
            None,
        ]
        rows = [
            {
                "log_partition": 0,
                "log_offset": 0,
                "record_key": "retired",
                "record_time": START,
            }
        ]
        rows[0]["temperature"] = 20
        for record in self.log(900, partitions=3):
            values = {
                "schema_version": self.rarely(self.randint(1, 3), [None, 4]),
                "device_id": self.rarely(
                    self.choice([7, 7, 1, 2, -3]), [None, 2**31, INT_MIN]
                ),
                "temperature": self.rarely(self.temperature(), [None]),
                "humidity": self.rarely(
                    self.randint(40, 42), [None, None, INT_MAX], 0.3
                ),
                "read_at": self.choice(read_times),
            }
            position = {name: record[name] for name in ("log_partition", "log_offset")}
            rows.append(self.rarely(record | values, rows) | position)
        return rows

    def device_log(self):
        locations = [
            (0.005, 0.005),
            (-0.005, 0.011),
            (0.012, 0.025),
            (0.045, 0.025),
            (0, 180),
            (0.01, -180),
        ]
        edge_case_locations = [
            (0.0, 0.0),
            (math.nan, 1.0),
            (None, 1.0),
            (90.5, 1.0),
            (-90.0, -0.5),
        ]
        latest_by_key = {}
        for record in self.log(900, partitions=1):
            if self.random() < 0.15 and record["record_key"] != "12":
                latitude, longitude = self.rarely(
                    self.choice(locations), edge_case_locations, 0.2
                )
                values = {
                    "device_id": record["log_offset"] * 2**12,
                    "serial": self.rarely(f"SN{self.randrange(900)}", ["", None], 0.2),
                    "firmware": self.choice(["v1", "v2", None]),
                    "model": self.choice(["probe", "Probe", None]),
                    "temperature_threshold": self.rarely(
                        self.randint(30, 38), [None, None, INT_MIN], 0.2
                    ),
                    "latitude": latitude,
                    "longitude": longitude,
                }
                key = record["record_key"]
                latest_by_key[key] = self.rarely(
                    values, [latest_by_key.get(key, values)], 0.3
                )
                yield record | latest_by_key[key]
        for offset, key in enumerate(("spare", "retired"), start=2**40):
            yield {
                "log_offset": offset,
                "record_key": key,
                "record_time": START,
                "temperature_threshold": 35,
            }

    def payload(self, schema_id):
        type_generators = {
            "int": self.temperature,
            "double": self.random,
            "float": self.price,
            "boolean": lambda: self.random() < 0.5,
            "string": lambda: self.text("a", "b"),
        }
        nullable_generators = {
            "humidity": self.temperature,
            "read_at": self.millis,
            "tag": lambda: b"\xff",
        }
        return [
            (
                self.rarely(nullable_generators[field["name"]](), [None], 0.3)
                if field["name"] in nullable_generators
                else type_generators.get(str(field["type"]), self.millis)()
            )
            for field in REGISTERED_SCHEMAS[schema_id][2]
        ]

    def damaged(self, valid_frame):
        header = valid_frame[:5]
        bodies = [
            b"",
            b"\xff" * 11,
            b"\x80\x80\x80\x80\x10\x02",
            b"\x02\x02\x04",
            encode_varint(-1) * 9,
        ]
        return [
            None,
            None,
            b"",
            valid_frame[:4],
            valid_frame[:-1],
            valid_frame + b"\x00",
            b'{"id": 1}',
            b"\x00\x80\x00\x00\x07" + valid_frame[5:],
            frame(300, [], []) + valid_frame[5:],
            header + valid_frame[5:].replace(b"a", b"\xc0"),
            header + b"\x82\x00\x80\x80\x00",
            *[header + body for body in bodies],
        ]

    def wire_records(self):
        client_headers = [
            {"key": "client", "value": value}
            for value in (b"java", b"\xed\xa0\x80", None, b"")
        ]
        other_header = {"key": "Client", "value": b"python"}
        for topic in (
            "temperature-telemetry",
            "devices",
            "users",
            "_transactions",
            "doors/open",
            "",
        ):
            schema_ids = [
                key for key, entry in REGISTERED_SCHEMAS.items() if entry[0] == topic
            ] or [1]
            for record in self.log(
                200 if topic.startswith("temp") else 90, partitions=2
            ):
                schema_id = self.choice(schema_ids)
                valid_frame = frame(
                    schema_id, REGISTERED_SCHEMAS[schema_id][2], self.payload(schema_id)
                )
                record |= {
                    "topic": topic,
                    "headers": self.rarely(
                        self.sample(
                            [*client_headers, other_header], self.randint(0, 3)
                        ),
                        [None],
                    ),
                    "record_value": self.rarely(
                        valid_frame, self.damaged(valid_frame), 0.25
                    ),
                }
                yield from [record] * self.rarely(1, [2, 5])

    def line(self):
        valid_ints = ["7", "-0", "2147483647", "-2147483648", "21", "35"]
        non_int32_values = r'2147483648 21.0 2e1 "21" "\u0032" "" true null [1] {"id":1,"id":2}'.split()
        invalid_values = non_int32_values * 3 + [
            "021",
            "+1",
            "NaN",
            "1.",
            "'a'",
            '"a\tb"',
            '"\\x"',
            "",
        ]
        names = [
            "id",
            "temperature",
            *self.sample(["humidity", "id", "ID", "\\u0069d", "note:"], 2),
        ]
        members = [
            f'"{name}"'
            + self.choice([":", ": ", " :"])
            + self.rarely(self.choice(valid_ints), invalid_values, 0.25)
            for name in self.sample(names, self.choice([1, 3, 4, 4]))
        ]
        text = "{" + ", ".join(members) + "}"
        edge_cases = [
            "",
            " ",
            "null",
            "21",
            '""',
            "{}",
            text[:-1],
            f"[{text}]",
            f"\t{text} ",
            f"\N{BOM}{text}",
        ]
        with_trailing_data = [
            text + suffix
            for suffix in ("x", "]", "}", ",", text, f",{text}", f",{text}]", " //")
        ]
        line = f"{self.choice(KEYS) or ''},{self.rarely(text, edge_cases + with_trailing_data, 0.3)}"
        return self.rarely(line, ["", "  ", "no comma", ",", "\N{BOM}7,{}"])

    def user_log(self):
        for record in self.log(200, partitions=3):
            yield record | {
                "registertime": self.rarely(self.millis(), [None]),
                "userid": self.rarely(self.text("ann", "bob"), [None], 0.2),
                "regionid": self.rarely(self.text("north"), [None]),
                "gender": self.rarely("OTHER", [None, "FEMALE"]),
            }

    def sales(self, num_records):
        for _ in range(num_records):
            day = self.randrange(-20, 4)
            second = self.choice([0, 59, 60, 3599, 86_399])
            yield {
                "transaction_id": self.choice(["a", "a", "b", "B", ""]),
                "product_id": self.choice(KEYS[:-1]),
                "category": self.choice(["seed", "seed", "Seed", "seed ", ""]),
                "quantity": self.rarely(self.randint(-1, 3), [INT_MAX, INT_MIN]),
                "price": Decimal(
                    self.rarely(self.choice(["1.50", "3.00"]), ["99999999.99", "-0.01"])
                ),
                "inserted_at": START + timedelta(days=day, seconds=second),
            }

    def transaction_log(self, existing_sales):
        new_sales = list(self.sales(60))
        for offset in range(0, 600, 3):
            sale = self.choice(self.choice([existing_sales, new_sales]))
            yield {
                "log_offset": offset,
                "record_time": sale["inserted_at"]
                + timedelta(microseconds=self.choice([0, 999_999])),
                "transaction_id": self.rarely(
                    self.text(sale["transaction_id"]), [None]
                ),
                "product_id": self.rarely(self.text(sale["product_id"]), [None]),
                "category": self.rarely(self.text(sale["category"]), [None]),
                "quantity": self.rarely(sale["quantity"], [None]),
                "price": self.rarely(
                    float(sale["price"]), [None, self.price(), self.price()], 0.5
                ),
            }

    def sales_changes(self, existing_sales):
        candidate_sales = existing_sales[:25] + list(self.sales(10))

        def make_row_image():
            sale = self.choice(candidate_sales) | {"quantity": self.randint(0, 5)}
            return self.rarely(
                sale, [None, *[sale | {name: None} for name in sale]], 0.2
            )

        for position in range(2**32, 2**32 + 120):
            before_image = make_row_image()
            change = {
                "log_position": position,
                "change_time": START - timedelta(seconds=position % 7),
                "op": self.choice("ccuuudrmD"),
                "old_row": before_image,
                "new_row": self.rarely(make_row_image(), [before_image], 0.3),
            }
            yield from [change] * self.rarely(1, [3])

    def sensor_readings(self):
        for sensor_id, num_readings in {
            "s1": 300,
            "S1": 120,
            "s2": 120,
            "": 40,
            "brief": 4,
        }.items():
            read_time = START
            for _ in range(num_readings):
                gap_seconds = self.rarely(
                    self.choice([0, 1200, 3600]),
                    [10_800, 10_800.000001, 21_600, 40_000],
                )
                read_time += timedelta(seconds=gap_seconds)
                temperature = round(
                    18 + 9 * math.sin(read_time.hour / 24 * math.tau) + self.random(), 1
                )
                reading = {
                    "sensor_id": sensor_id,
                    "read_time": read_time,
                    "temperature": self.rarely(
                        temperature, [0.0, 35.0, 35.5, -9.0, 60.0, *EDGE_CASE_NUMBERS]
                    ),
                    "humidity": self.rarely(
                        50.0, [0.0, -0.0, 20.0, 90.1, 1e300, *EDGE_CASE_NUMBERS], 0.3
                    ),
                }
                yield from [reading] * self.rarely(1, [2])

    def consumer_commits(self):
        for commit_no in range(14):
            partition = self.randrange(4)
            offset = partition * (2**32 - 20_000) + self.choice(
                [5, 40_030, 200_000, 10**7]
            )
            yield {
                "commit_no": commit_no,
                "group_name": self.choice(
                    ["billing-eu", "billing-eu", "Billing-EU", ""]
                ),
                "log_partition": partition,
                "next_offset": self.rarely(offset, [None], 0.15),
                "commit_time": START,
            }
