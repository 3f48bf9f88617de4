"""Flat Avro record schemas and reader/writer schema resolution rules."""

import json
from dataclasses import dataclass, replace
from typing import Any

# Spark type for each Avro primitive.
SPARK_TYPES = {
    "null": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}
# Spark type for each supported logical type; others are read as their underlying primitive.
LOGICAL_TYPES = {
    ("int", "date"): "date",
    ("long", "timestamp-millis"): "timestamp",
    ("long", "timestamp-micros"): "timestamp",
    ("long", "local-timestamp-millis"): "timestamp_ntz",
    ("long", "local-timestamp-micros"): "timestamp_ntz",
}
# Writer-to-reader type promotions allowed by the Avro specification.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class UnsupportedSchema(ValueError):
    """Raised when a schema is not a flat record of primitives."""


@dataclass(frozen=True)
class Field:
    """A record field whose type is a primitive or a union of primitives."""

    name: str
    branches: tuple[str, ...]
    is_union: bool = False
    logical_type: str | None = None
    has_default: bool = False
    default: Any = None

    @classmethod
    def parse(cls, definition: dict[str, Any]) -> "Field":
        """Parse one entry of a schema's "fields". A default nested inside the type is ignored."""
        is_union = isinstance(definition["type"], list)
        members = definition["type"] if is_union else [definition["type"]]
        type_specs = [
            member if isinstance(member, dict) else {"type": member}
            for member in members
        ]
        branches = tuple(spec["type"] for spec in type_specs)
        if not all(
            isinstance(branch, str) and branch in SPARK_TYPES for branch in branches
        ):
            raise UnsupportedSchema(
                f"field {definition['name']!r} is not of a primitive type"
            )
        logical_type = next(
            (spec["logicalType"] for spec in type_specs if "logicalType" in spec), None
        )
        has_default = "default" in definition
        default = definition.get("default")
        return cls(
            definition["name"], branches, is_union, logical_type, has_default, default
        )

    @property
    def optional(self) -> bool:
        """Whether the field is nullable."""
        return "null" in self.branches

    @property
    def primitive(self) -> str:
        """The field's Avro primitive type. A column cannot represent a union of multiple non-null types."""
        primitives = [branch for branch in self.branches if branch != "null"] or [
            "null"
        ]
        if len(primitives) > 1:
            raise UnsupportedSchema(f"field {self.name!r} mixes the types {primitives}")
        return primitives[0]

    @property
    def spark_type(self) -> str:
        """The field's Spark SQL type."""
        return LOGICAL_TYPES.get(
            (self.primitive, self.logical_type), SPARK_TYPES[self.primitive]
        )

    @property
    def is_millis(self) -> bool:
        """Whether the field is a millisecond timestamp, which can exceed Spark's timestamp range."""
        return self.spark_type.startswith("timestamp") and self.logical_type.endswith(
            "millis"
        )

    def or_null(self) -> "Field":
        """Return a nullable version of this field."""
        return (
            self
            if self.optional
            else replace(self, branches=("null", *self.branches), is_union=True)
        )

    def accepts(self, writer_type: str) -> bool:
        """Return whether this reader field can read a value written as the primitive `writer_type`."""
        return any(
            branch in (writer_type, *PROMOTIONS.get(writer_type, ()))
            for branch in self.branches
        )


@dataclass(frozen=True)
class RecordSchema:
    """A flat record schema. Versions are matched by field name, as record names and namespaces differ."""

    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, definition: str) -> "RecordSchema":
        """Parse a schema from its JSON definition."""
        match json.loads(definition):
            case {"fields": fields}:
                return cls(tuple(Field.parse(field) for field in fields))
        raise UnsupportedSchema("the schema is not a record")

    def field(self, name: str) -> Field | None:
        """Return the field with this exact name, or None."""
        return next((field for field in self.fields if field.name == name), None)

    def select(self, *names: str) -> "RecordSchema":
        """Project the schema onto the given fields so decoding does not materialize the other columns."""
        return RecordSchema(
            tuple(field for field in self.fields if field.name in names)
        )

    def missing_from(self, writer_schema: "RecordSchema") -> list[str]:
        """Return the names of reader fields that are absent from `writer_schema` and have no default."""
        missing_fields = [
            field for field in self.fields if writer_schema.field(field.name) is None
        ]
        return [field.name for field in missing_fields if not field.has_default]

    def misfits_of(self, writer_schema: "RecordSchema") -> dict[str, list[int]]:
        """Map shared field names to their incompatible writer branch indices, omitting compatible fields."""
        incompatible_branches = {
            field.name: [
                index
                for index, branch in enumerate(writer_field.branches)
                if not field.accepts(branch)
            ]
            for field in self.fields
            if (writer_field := writer_schema.field(field.name))
        }
        return {
            name: branches
            for name, branches in incompatible_branches.items()
            if branches
        }

    def can_read(self, writer_schema: "RecordSchema") -> bool:
        """Return whether this schema is backward compatible, i.e. can read any `writer_schema` record."""
        return not self.missing_from(writer_schema) and not self.misfits_of(
            writer_schema
        )
