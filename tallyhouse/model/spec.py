"""Declarative table schemas and constraints.

Parquet stores types but not length limits, NOT NULL constraints, keys or foreign keys. A table
definition captures all of these, so the same loader and validation checks work for any model.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum
from graphlib import TopologicalSorter


class Kind(StrEnum):
    ID = "id"
    INT = "int"
    SMALLINT = "smallint"
    TINYINT = "tinyint"
    BIT = "bit"
    MONEY = "money"
    DATE = "date"
    TIME = "time"
    DATETIME = "datetime"
    UUID = "uuid"
    TEXT = "text"
    CHAR = "char"


# TINYINT is unsigned, so it maps to smallint. TIME is stored as seconds since midnight.
SPARK_TYPES = {
    Kind.ID: "bigint",
    Kind.INT: "int",
    Kind.SMALLINT: "smallint",
    Kind.TINYINT: "smallint",
    Kind.BIT: "boolean",
    Kind.MONEY: "decimal(20,2)",
    Kind.DATE: "date",
    Kind.TIME: "int",
    Kind.DATETIME: "timestamp_ntz",
    Kind.UUID: "string",
    Kind.TEXT: "string",
    Kind.CHAR: "string",
}


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced table."""

    name: str
    kind: Kind
    width: int | None = None
    required: bool = True
    parent: str | None = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]

    @property
    def is_text(self) -> bool:
        return self.kind in (Kind.TEXT, Kind.CHAR)


@dataclass(frozen=True)
class Table:
    """A table definition with its primary ``key`` and at most one additional ``unique`` key.

    With ``identity``, the loader generates the key and ignores any supplied value. Updates may
    not set a ``protected`` column. If ``delete_refusal`` is set, deletes are rejected with that
    message. The only exception is erasing a person and all their records, which is allowed only
    if the table is ``erasable``.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    identity: bool = False
    protected: tuple[str, ...] = ()
    delete_refusal: str | None = None
    erasable: bool = False

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    @property
    def value_fields(self) -> list[Field]:
        """The fields that are not part of the primary key."""
        return [field for field in self.fields if field.name not in self.key]

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields supplied on insert, excluding any identity key."""
        return self.value_fields if self.identity else list(self.fields)

    @property
    def supplied_key(self) -> tuple[str, ...]:
        """The primary key if it is supplied on insert and so may be duplicated, otherwise empty."""
        return () if self.identity else self.key

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


@dataclass(frozen=True)
class Model:
    """Tables that are loaded together and whose foreign keys only reference each other."""

    name: str
    tables: tuple[Table, ...]

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def referrers(self, name: str) -> list[tuple[Table, Field]]:
        """Return the (table, field) pair of each foreign key that references the named table."""
        foreign_keys = [
            (table, field) for table in self.tables for field in table.foreign_keys
        ]
        return [(table, field) for table, field in foreign_keys if field.parent == name]


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into topological levels, parents first, ignoring parents not in ``tables``."""
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter()
    for table in by_name.values():
        sorter.add(
            table.name,
            *[fk.parent for fk in table.foreign_keys if fk.parent in by_name],
        )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        names = sorter.get_ready()
        levels.append([by_name[name] for name in names])
        sorter.done(*names)
    return levels
