"""Size checks that guard collect and broadcast operations."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType

MAX_METADATA_ROWS = 100_000
_WORD_BYTES = 8


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect planning metadata, such as schemas or offsets; raise if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of `df`, which file sizes understate."""
    row_bytes = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
