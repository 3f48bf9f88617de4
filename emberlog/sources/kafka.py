"""Kafka source. Requires Spark's `spark-sql-kafka` package on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

FORMAT = "kafka"
SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaSource:
    """Kafka source configuration: bootstrap servers, the folder of non-topic tables, and reader options."""

    servers: str
    tables_dir: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def parse(cls, uri: str) -> "KafkaSource | None":
        """Read `kafka://SERVERS?tables=FOLDER&OPTION=VALUE`; None for an address of another kind."""
        if not uri.startswith(SCHEME):
            return None
        servers, _, query = uri.removeprefix(SCHEME).partition("?")
        options = dict(parse_qsl(query))
        if "tables" not in options:
            raise ValueError(
                "a Kafka address needs ?tables=FOLDER, the folder of schema_versions"
            )
        return cls(servers, options.pop("tables"), options)

    def with_defaults(self, **options: str) -> "KafkaSource":
        """Return a copy with default options added. Options set in the URI take precedence."""
        return replace(self, options={**options, **self.options})

    def read(
        self, spark: SparkSession, topics: Sequence[str], streaming: bool
    ) -> DataFrame:
        """Read topics with the `wire_records` schema, from the earliest offsets or a stream's checkpoint."""
        read_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        reader = spark.readStream if streaming else spark.read
        return reader.load(format=FORMAT, **read_options).select(
            col("offset").alias("log_offset"),
            col("partition").alias("log_partition"),
            "topic",
            col("key").cast("string").alias("record_key"),
            col("timestamp").alias("record_time"),
            "headers",
            col("value").alias("record_value"),
        )
