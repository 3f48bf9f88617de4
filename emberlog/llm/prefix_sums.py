"""Distributed prefix sums over a range-partitioned DataFrame, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from emberlog.functions import ColumnOrName, alias_columns, zero_if_null
from emberlog.llm.columns import lookup
from emberlog.plans.lineage import materialize


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: Column
) -> DataFrame:
    """Add a column for each entry in `values` with its exclusive prefix sum within the group.

    Rows are range-partitioned, so a large group spans many tasks. Only per-partition totals are
    combined across tasks. The partitions are materialized because each consumer would otherwise
    resample the range boundaries. `group_cols` must be non-null, and `order_by` must be unique
    within a group.
    """

    def prefix_sum(
        value: ColumnOrName, keys: Sequence[str], sort_cols: Sequence[ColumnOrName]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zero_if_null(F.sum(value).over(window))

    range_keys = [*group_cols, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*range_keys).agg(
        *alias_columns({name: F.sum(value) for name, value in values.items()})
    )
    offset_struct = struct(
        *alias_columns(
            {name: prefix_sum(name, group_cols, ["_range"]) for name in values}
        )
    )
    offsets = lookup(
        totals.select(*range_keys, offset_struct.alias("_carried")), *range_keys
    )
    local_sums = partitioned.withColumns(
        {
            name: prefix_sum(value, range_keys, order_by)
            for name, value in values.items()
        }
    )
    global_sums = offsets.join(local_sums).withColumns(
        {name: col(name) + col("_carried")[name] for name in values}
    )
    return global_sums.select(*df.columns, *values)
