"""Physical table layouts that enable data skipping and co-located joins.

A layout is stored with its table. Appends and rewrites reuse it until a new one is specified.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.clock import truncate_to_day
from tallyhouse.functions.text import normalise_for_comparison, normalise_text
from tallyhouse.operators.joins import hot_key_condition
from tallyhouse.sources.folders import NO_SUCCESS_FILE_OPTIONS, rebalance_by, list_names

# Range numbers wrap around at this limit, which bounds driver collects and directory listings.
MAX_RANGES = 4096

# Prefix of the directories that hold a bucketed table's hot keys.
_UNPARTITIONED_PREFIX = "write=s"


@dataclass(frozen=True)
class Layout:
    """Default layout with no sorting, partitioning or bucketing."""

    @property
    def hidden(self) -> dict[str, str]:
        """Names and types of the hidden columns that this layout adds to the table."""
        return {}

    def write(self, df: DataFrame, table_path: str) -> list[str]:
        """Write to new directories under ``table_path`` and return their relative paths."""
        folder = _unique_folder_name()
        df.write.options(**NO_SUCCESS_FILE_OPTIONS, **self._options()).parquet(
            f"{table_path}/{folder}"
        )
        return [folder]

    def _options(self) -> dict[str, Any]:
        return {}


@dataclass(frozen=True)
class Sorted(Layout):
    """Layout sorted ascending by ``order``, with non-overlapping ranges across files.

    Strings sort by their normalised value. Filters on the leading sort columns skip row groups
    using min/max statistics. Bloom filters on the ``bloom_filters`` columns do the same for point
    lookups on unsorted columns. Spark cannot push down ``timestamp_ntz`` predicates, so each column
    in ``times`` gets a hidden date column. It cannot push down case-insensitive comparisons either,
    so each column in ``texts`` gets a hidden normalised copy, on which any Bloom filter is built.
    """

    order: Sequence[str]
    bloom_filters: Sequence[str] = ()
    times: Sequence[str] = ()
    rows_per_group: int = 250_000
    texts: Sequence[str] = ()

    @property
    def hidden(self) -> dict[str, str]:
        date_types = dict.fromkeys(map(day_column, self.times), "date")
        return date_types | dict.fromkeys(map(folded_column, self.texts), "string")

    def write(self, df: DataFrame, table_path: str) -> list[str]:
        sort_keys = [normalise_for_comparison(df, name) for name in self.order]
        hidden_cols = {day_column(name): truncate_to_day(name) for name in self.times}
        hidden_cols |= {
            folded_column(name): normalise_text(name) for name in self.texts
        }
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return super().write(sorted_df.withColumns(hidden_cols), table_path)

    def _options(self) -> dict[str, Any]:
        options = {"parquet.block.row.count.limit": self.rows_per_group}
        for column in self.bloom_filters:
            name = folded_column(column) if column in self.texts else column
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = self.rows_per_group
        return options


@dataclass(frozen=True)
class Partitioned(Layout):
    """Layout with one partition directory per value of ``column``."""

    column: str

    def write(self, df: DataFrame, table_path: str) -> list[str]:
        folder = _unique_folder_name()
        writer = rebalance_by(df, self.column).write.options(**NO_SUCCESS_FILE_OPTIONS)
        writer.parquet(f"{table_path}/{folder}", partitionBy=self.column)
        entries = list_names(df.sparkSession, f"{table_path}/{folder}")
        return [f"{folder}/{entry}" for entry in entries if "=" in entry]


@dataclass(frozen=True)
class IdRanges(Layout):
    """Layout partitioned into ranges of ``width`` consecutive ``key`` values.

    Reading or updating a batch of keys only touches the partitions that contain them. Null keys
    go to the first range.
    """

    key: str
    width: int = 1 << 20
    column: ClassVar[str] = "_range"

    @property
    def hidden(self) -> dict[str, str]:
        return {self.column: "bigint"}

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the partition column holding each row's range number."""
        range_expr = f"pmod(zeroifnull({self.key}) DIV {self.width:d}, {MAX_RANGES})"
        return df.withColumn(self.column, expr(range_expr))

    def touched_by(self, df: DataFrame) -> list[int]:
        return [
            row[0] for row in self.locate(df).select(self.column).distinct().collect()
        ]

    def is_among(self, ranges: Sequence[int]) -> Column:
        return col(self.column).isin(list(ranges))

    def write(self, df: DataFrame, table_path: str) -> list[str]:
        return Partitioned(self.column).write(self.locate(df), table_path)


@dataclass(frozen=True)
class Bucketed(Layout):
    """Layout bucketed by ``key`` and sorted by it within each bucket.

    Identically bucketed tables can be joined and grouped on the key without a shuffle. Buckets
    cannot be split later, so rows with hot keys are written to separate, unbucketed files.
    """

    key: str
    buckets: int

    def write(self, df: DataFrame, table_path: str) -> list[str]:
        folders = [_unique_folder_name()]
        if is_hot_key := hot_key_condition(df, [self.key], self.buckets):
            folders.append(_unique_folder_name(_UNPARTITIONED_PREFIX))
            df.where(is_hot_key).write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(
                f"{table_path}/{folders[1]}"
            )
            df = df.where(f"NOT {is_hot_key}")
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        temp_table = f"tallyhouse_{uuid4().hex}"
        location = f"{table_path}/{folders[0]}"
        writer = df.repartition(self.buckets, self.key).write.bucketBy(
            self.buckets, self.key
        )
        writer.sortBy(self.key).saveAsTable(
            temp_table, "parquet", path=location, **NO_SUCCESS_FILE_OPTIONS
        )
        df.sparkSession.sql(f"DROP TABLE {temp_table}")
        return folders


_LAYOUTS = {
    cls.__name__: cls for cls in (Layout, Sorted, Partitioned, IdRanges, Bucketed)
}


@dataclass(frozen=True)
class TableFiles:
    """Metadata for a stored table: column types, data directories and layout."""

    types: dict[str, str]
    folders: list[str]
    layout: Layout = Layout()

    @property
    def schema(self) -> str:
        """DDL schema of the table's columns followed by the layout's hidden columns."""
        types = self.types | self.layout.hidden
        return ", ".join(f"`{column}` {dtype}" for column, dtype in types.items())

    def parts(self) -> list["TableFiles"]:
        """Split into the files that follow the layout and the unbucketed hot-key files, if any."""
        unbucketed = [
            folder
            for folder in self.folders
            if folder.startswith(_UNPARTITIONED_PREFIX)
        ]
        return (
            [self.without(unbucketed), TableFiles(self.types, unbucketed)]
            if unbucketed
            else [self]
        )

    def without(self, folders: Sequence[str]) -> "TableFiles":
        excluded = set(folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )

    def to_json(self) -> dict:
        return {**asdict(self), "layout_kind": type(self.layout).__name__}

    @classmethod
    def from_json(cls, entry: dict) -> "TableFiles":
        layout_args = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entry["layout"].items()
        }
        return cls(
            entry["types"],
            entry["folders"],
            _LAYOUTS[entry["layout_kind"]](**layout_args),
        )


def day_column(time: str) -> str:
    return f"_{time}_day"


def folded_column(text: str) -> str:
    return f"_{text}_folded"


def _unique_folder_name(prefix: str = "write=w") -> str:
    return f"{prefix}{uuid4().hex}"
