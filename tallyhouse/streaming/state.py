"""Streaming state partitioned by id range, so micro-batches access only affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.sources import Draft, Store, Tables
from tallyhouse.sources.layouts import IdRanges


class StatePartitioner:
    """Partitions a store's tables into ranges of ``width`` consecutive ``key`` values."""

    def __init__(self, store: Store, key: str, width: int):
        self._store = store
        self._layout = IdRanges(key, width)

    def touched_by(self, df: DataFrame) -> list[int]:
        return self._layout.touched_by(df)

    def read(self, partitions: Sequence[int], *names: str) -> Tables:
        """Read the named tables with a partition filter, skipping tables that do not exist."""
        tables = {}
        for name in self._store.files.keys() & names:
            [df] = self._store.scans(name, self._store.files[name])
            tables[name] = df.where(self._layout.is_among(partitions)).drop(
                self._layout.column
            )
        return tables

    def write(
        self, draft: Draft, name: str, df: DataFrame, replacing: Sequence[int] = ()
    ) -> None:
        """Write to a table, overwriting the partitions in ``replacing`` and appending to others."""
        draft.replace_partitions(name, df, self._layout, replacing)
