"""Backend-independent interface for relational tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from emberlog.relational.definition import TableColumn, TableDefinition


class Table(ABC):
    """A table populated by named loads. Each load is atomic and idempotent."""

    @abstractmethod
    def definition(self) -> TableDefinition | None:
        """Return the stored table definition, or None if the table does not exist."""

    @abstractmethod
    def has_load(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows in parallel, using disjoint partitions that cover the whole table."""

    @abstractmethod
    def _create(self, definition: TableDefinition) -> None: ...

    @abstractmethod
    def _add_columns(self, columns: tuple[TableColumn, ...]) -> None: ...

    @abstractmethod
    def _insert(self, rows: DataFrame, load_id: str, replacing: bool) -> None: ...

    def prepare(self, desired: TableDefinition) -> TableDefinition:
        """Create the table or add any missing columns, and return the resulting definition."""
        existing = self.definition()
        if existing is None:
            self._create(desired)
            return self.definition()
        evolved = existing.evolve(desired)
        if evolved != existing:
            self._add_columns(evolved.columns[len(existing.columns) :])
        return evolved

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Insert `rows` unless the load is already committed. Any invalid row fails the whole load.

        Use `TableDefinition.check` beforehand to separate out invalid rows.
        """
        if not self.has_load(load_id):
            self._insert(self.definition().enforce(rows), load_id, replacing=False)

    def replace(self, rows: DataFrame, load_id: str) -> None:
        """Upsert `rows` by primary key, with the same guarantees as `append`."""
        if not self.has_load(load_id):
            self._insert(self.definition().enforce(rows), load_id, replacing=True)
