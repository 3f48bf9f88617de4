"""Hadoop file system helpers and atomic writes.

Output is written to a hidden staging folder and then renamed into place, so readers never see
partial output and a failed attempt needs no cleanup. Existing output is never overwritten.
Like Spark's own streaming checkpoints, this relies on the file system's atomic rename.
"""

import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberlog.session import session_defaults

# Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Each open Parquet file buffers a row group, so concurrent writers share a single file's usual 128 MB.
_BUFFER_BYTES = 128 * 1024 * 1024
_PAGES_PER_ROW_GROUP = 16
_MIN_OPEN_FILE_LIMIT = 8
# Above this limit, row groups are too small to read efficiently and executors run low on file handles.
_MAX_OPEN_FILES = 128


def _hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host that Spark would resolve."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Callers must only pass folders they wrote during the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all names in one JVM call, since a stream's folder gains an entry with every batch.
    paths = _hadoop_class(spark, "fs.FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    lines = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [posixpath.basename(line) for line in lines.splitlines()]


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the integer values of a folder's `<label>=N` partitions in ascending order."""
    entries = (name.partition("=") for name in list_names(spark, folder))
    return sorted(int(value) for name, _, value in entries if name == label)


def _staging_path(target: str) -> str:
    return f"{posixpath.dirname(target)}/_staging/{uuid.uuid4().hex}"


def _commit_staged(spark: SparkSession, staged: str, target: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"another writer has already published {target}")
    if not fs.rename(_get_filesystem_and_path(spark, staged)[1], hadoop_path):
        raise OSError(f"could not rename {staged} to {target}")


def _open_file_limit(subfolders: int | None) -> int:
    if subfolders is None or subfolders > _MAX_OPEN_FILES:
        return _MIN_OPEN_FILE_LIMIT
    # Spark falls back to sorting when the limit is reached, not when it is exceeded.
    return max(_MIN_OPEN_FILE_LIMIT, subfolders + 1)


def _buffer_options(max_open_files: int) -> dict[str, str]:
    row_group_size = _BUFFER_BYTES // max_open_files
    page_size = str(row_group_size // _PAGES_PER_ROW_GROUP)
    return {
        "parquet.block.size": str(row_group_size),
        "parquet.page.size": page_size,
        "parquet.dictionary.page.size": page_size,
    }


def write_rows(
    rows: DataFrame,
    target: str,
    *,
    partition_by: Sequence[str] = (),
    subfolders: int | None = None,
    presorted: bool = False,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Atomically write `rows` to the new folder `target`.

    With `partition_by`, each task keeps one file open per output partition instead of sorting its
    rows first. This applies to up to 128 partitions if their count is given as `subfolders`;
    otherwise Spark sorts the remaining rows once eight files are open. Rows that are `presorted`,
    with `partition_by` as the leading sort keys, need only one open file and keep their order.
    """
    staged = _staging_path(target)
    defaults = WRITE_DEFAULTS
    options = dict(options or {})
    if partition_by and not presorted:
        max_open_files = _open_file_limit(subfolders)
        defaults = defaults | {
            "spark.sql.maxConcurrentOutputFileWriters": str(max_open_files)
        }
        options = _buffer_options(max_open_files) | options
    with session_defaults(rows.sparkSession, defaults):
        rows.write.save(staged, file_format, partitionBy=list(partition_by), **options)
    _commit_staged(rows.sparkSession, staged, target)


def write_text(spark: SparkSession, target: str, text: str) -> None:
    """Atomically write a short string, such as a saved offset, to the new file `target`."""
    staged = _staging_path(target)
    fs, hadoop_path = _get_filesystem_and_path(spark, staged)
    output_stream = fs.create(hadoop_path, False)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()
    _commit_staged(spark, staged, target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        return input_stream.readAllBytes().decode()
    finally:
        input_stream.close()
