"""Schema registry lookups. Jobs only read the registry; they never register a schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from emberlog.avro.schema import RecordSchema, UnsupportedSchema
from emberlog.plans.sizing import collect_metadata

SUBJECT_SUFFIX = "-value"


@dataclass(frozen=True)
class Registration:
    """A registered version of a subject's schema, with the ID used in frame headers."""

    schema_id: int
    subject: str
    version: int
    schema: RecordSchema


@dataclass(frozen=True)
class Registry:
    """A snapshot of the schema registry, ordered by subject and version.

    Attributes:
        unsupported: Registrations that are not flat records, each stored with an empty schema. They
            do not block other topics or readers of other versions.
    """

    entries: Sequence[Registration]
    unsupported: Sequence[Registration] = ()

    @classmethod
    def from_table(cls, schema_versions_df: DataFrame) -> "Registry":
        """Load a registry from a table of `schema_id`, `subject`, `schema_version` and `definition`."""
        entries, unsupported = [], []
        rows = collect_metadata(schema_versions_df, "registered schemas")
        for row in sorted(rows, key=lambda row: (row.subject, row.schema_version)):
            make_registration = partial(
                Registration, row.schema_id, row.subject, row.schema_version
            )
            try:
                entries.append(make_registration(RecordSchema.parse(row.definition)))
            except UnsupportedSchema:
                unsupported.append(make_registration(RecordSchema(())))
        return cls(entries, tuple(unsupported))

    def topics(self) -> list[str]:
        """Return the topics that have a registered value schema."""
        subjects = dict.fromkeys(
            entry.subject for entry in (*self.entries, *self.unsupported)
        )
        return [
            name.removesuffix(SUBJECT_SUFFIX)
            for name in subjects
            if name.endswith(SUBJECT_SUFFIX)
        ]

    def versions(self, topic: str) -> list[Registration]:
        """Return all supported versions of a topic's value schema, oldest first."""
        return [
            entry for entry in self.entries if entry.subject == topic + SUBJECT_SUFFIX
        ]

    def get(self, topic: str, version: int | None = None) -> Registration:
        """Return a version of a topic's value schema (default: latest). Never falls back to an older one."""
        matches = [
            entry
            for entry in (*self.entries, *self.unsupported)
            if entry.subject == topic + SUBJECT_SUFFIX
            and version in (None, entry.version)
        ]
        if not matches:
            raise LookupError(
                f"version {version or 'latest'} of topic {topic!r} is not registered"
            )
        registration = max(matches, key=lambda entry: entry.version)
        if registration in self.unsupported:
            raise UnsupportedSchema(
                f"version {registration.version} of topic {topic!r} is not a flat record"
            )
        return registration

    def common_reader(self, topic: str) -> RecordSchema:
        """Return a topic's latest schema, making fields nullable if any version may leave them unset."""
        latest = self.get(topic).schema
        schemas = [entry.schema for entry in self.versions(topic)]
        nullable_names = {
            name for schema in schemas for name in latest.missing_from(schema)
        }
        nullable_names |= {
            field.name
            for schema in schemas
            for field in schema.fields
            if field.optional
        }
        fields = [
            field.or_null() if field.name in nullable_names else field
            for field in latest.fields
        ]
        return RecordSchema(tuple(fields))
