"""File sinks for micro-batches and versioned batch job output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberlog import storage


@dataclass(frozen=True)
class BatchFolder:
    """An append-only folder with one `batch=N` partition per micro-batch.

    Spark replays a micro-batch if the job stopped before committing it. Keying the output path by
    batch ID gives `foreachBatch` exactly-once writes.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return StructType.fromDDL(self.schema).names

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the written batch IDs in ascending order, optionally only those below `before`."""
        written_ids = storage.list_partition_numbers(self.spark, self.path, "batch")
        return [
            batch_id for batch_id in written_ids if before is None or batch_id < before
        ]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the declared columns of `df` as a batch, unless it already exists, and read it back."""
        target = f"{self.path}/batch={batch_id}"
        if storage.exists(self.spark, target):
            write_noop(df)
        else:
            storage.write_rows(
                df.select(*self.columns),
                target,
                partition_by=self.partition_by,
                file_format=self.file_format,
                options=self.options,
            )
        return self.read_batch(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, optionally only those preceding batch `before`."""
        return self.read_batches(self.batch_ids(before)).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read_batches([batch_id]).drop("batch")

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for folders where each batch supersedes the previous one."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **self.options
        )
        return df.select(*self.columns, "batch").fillna("", self.partition_by)

    def stream(self) -> DataFrame:
        """Read the folder as a stream, so that a downstream job can consume it."""
        storage.make_folder(self.spark, self.path)
        reader = self.spark.readStream.options(recursiveFileLookup=True, **self.options)
        return reader.load(self.path, self.file_format, self.schema)


def schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string, for use as a folder's schema."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def write_noop(df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink, so that streaming state is still updated."""
    df.write.format("noop").mode("append").save()


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the `version=N` output path for a batch job's next run."""
    return f"{path}/version={max(storage.list_partition_numbers(spark, path, 'version'), default=0) + 1}"


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of a batch job's latest published version."""
    versions = storage.list_partition_numbers(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {path}")
    return f"{path}/version={versions[-1]}"


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    subfolders: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Publish `df` as the current version of a table and read it back.

    Readers of the previous version are unaffected. String `partition_by` columns hold no nulls.
    For `subfolders` and `presorted`, see `storage.write_rows`.
    """
    spark = df.sparkSession
    target = next_version_path(spark, path)
    storage.write_rows(
        df,
        target,
        partition_by=partition_by,
        subfolders=subfolders,
        presorted=presorted,
    )
    published_df = spark.read.schema(df.schema).parquet(target)
    # A folder name cannot be empty, so Spark reads an empty partition value as null.
    return published_df.select(*df.columns).fillna("", list(partition_by))
