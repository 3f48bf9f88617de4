"""Table definitions: column constraints, row validation and schema evolution."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, length, lit, nullif, when

from emberlog.avro.schema import RecordSchema
from emberlog.functions import is_finite
from emberlog.functions.casts import convert
from emberlog.functions.time import in_calendar

_RANGE_CHECKS = {"float": is_finite, "double": is_finite, "timestamp": in_calendar}


class IncompatibleSchemaError(ValueError):
    """Raised when a load requires a schema change that existing rows would violate."""


@dataclass(frozen=True)
class TableColumn:
    """A column's Spark type and database constraints.

    Two flags describe columns read from a database. `bounded` allows only finite numbers and
    timestamps in the years 1000 to 9999. `self_filling` means the column has a server-side default.
    """

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    default: Any = None
    bounded: bool = False
    self_filling: bool = False

    def fault(self, raw_value: Column, converted: Column) -> Column:
        """Return the validation error for a value, or null if it is valid."""
        error = when(raw_value.isNotNull() & converted.isNull(), f"type:{self.name}")
        if self.required:
            error = error.when(raw_value.isNull(), f"missing:{self.name}")
        if self.max_length is not None:
            error = error.when(
                length(converted) > self.max_length, f"too_long:{self.name}"
            )
        if self.bounded and self.dtype in _RANGE_CHECKS:
            error = error.when(
                ~_RANGE_CHECKS[self.dtype](converted), f"out_of_range:{self.name}"
            )
        return error


@dataclass(frozen=True)
class TableDefinition:
    """A table's columns and optional primary key."""

    columns: tuple[TableColumn, ...]
    primary_key: tuple[str, ...] = ()

    @classmethod
    def for_records(cls, schema: RecordSchema) -> "TableDefinition":
        """Build a definition with one column per field and no primary key, preserving nullability."""
        return cls(
            tuple(
                TableColumn(
                    field.name,
                    field.spark_type,
                    not field.optional,
                    default=field.default,
                )
                for field in schema.fields
            )
        )

    @property
    def names(self) -> list[str]:
        """The column names."""
        return [column.name for column in self.columns]

    def evolve(self, target: "TableDefinition") -> "TableDefinition":
        """Add the new columns from `target`. Existing columns are never altered or dropped."""
        new_columns = tuple(
            column for column in target.columns if column.name not in self.names
        )
        incompatible = [
            column.name
            for column in new_columns
            if column.required and column.default is None
        ]
        if incompatible:
            raise IncompatibleSchemaError(
                f"cannot add required columns without a default: {incompatible}"
            )
        return replace(self, columns=self.columns + new_columns)

    def check(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's types and add `reason`: the row's validation errors, or null.

        Defaults apply to missing columns but not to null values. Extra columns are preserved so
        that rejected rows can be traced.
        """
        converted, reason = self._conform(df)
        return df.withColumns({**converted, "reason": reason})

    def fault(self, df: DataFrame, struct_col: str) -> Column:
        """Validate `struct_col` as a row of this table and return its errors, or null if it is valid."""
        return self._conform(df.select(f"{struct_col}.*"), col(struct_col).getField)[1]

    def enforce(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema. Any invalid row raises when the result is evaluated."""
        converted, reason = self._conform(df)
        raise_error = F.raise_error(concat(lit("the table refuses a row: "), reason))
        valid_df = df.filter(when(reason.isNull(), True).otherwise(raise_error))
        return valid_df.select(
            *[value.alias(name) for name, value in converted.items()]
        )

    def _conform(
        self, df: DataFrame, get_column: Callable[[str], Column] = col
    ) -> tuple[dict[str, Column], Column]:
        source_types = dict(df.dtypes)
        converted = {}
        errors = []
        for column in self.columns:
            if column.name in source_types:
                raw_value = get_column(column.name)
                source_type = source_types[column.name]
            elif column.self_filling:
                continue
            else:
                raw_value = lit(column.default)
                source_type = column.dtype
            converted[column.name] = convert(raw_value, source_type, column.dtype)
            errors.append(column.fault(raw_value, converted[column.name]))
        return converted, nullif(concat_ws(",", *errors), lit(""))
