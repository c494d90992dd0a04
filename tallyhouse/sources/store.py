"""Versioned Parquet storage with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new data is durable. A transaction
therefore writes to new directories and commits by adding a small manifest that lists every table's
directories. Readers use the latest manifest, so failed or aborted transactions are never visible.

    <root>/_versions/0000000007.json
    <root>/<table>/write=<id>/...
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ChangeRefused, ConcurrentChange
from tallyhouse.model import MODELS, Model
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import JobPool
from tallyhouse.sources import databases
from tallyhouse.sources.folders import (
    qualify_path,
    new_scratch_path,
    list_names,
    publish_text,
    read_text,
)
from tallyhouse.sources.layouts import (
    Bucketed,
    IdRanges,
    Layout,
    Partitioned,
    TableFiles,
)
from tallyhouse.sources.loaded import TABLE_ALIASES, is_model_view, view
from tallyhouse.sources.tables import Source, Tables, literal_table, open_tables


class Store(Mapping[str, DataFrame]):
    """Snapshot of the tables under ``root``, as of when this instance was opened or last committed.

    Loaded models can also be read by their input table names. Any other table that has not been
    written falls back to ``base``. ``marks`` holds progress metadata, committed atomically with the
    tables to make processing idempotent. A store supports a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.base = {} if base is None else base
        self.version = 0
        self.files: dict[str, TableFiles] = {}
        self.marks: dict[str, Any] = {}
        filenames = list_names(spark, f"{self.root}/_versions")
        if latest := max(
            (name for name in filenames if name.endswith(".json")), default=None
        ):
            manifest_json = read_text(spark, f"{self.root}/_versions/{latest}")
            self._follow(int(latest.removesuffix(".json")), json.loads(manifest_json))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.files:
            return self.read_files(name, self.files[name])
        return view(name, self) if is_model_view(name, self.files) else self.base[name]

    def __contains__(self, name: object) -> bool:
        return (
            name in self.files or is_model_view(name, self.files) or name in self.base
        )

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self.files, *self.base]))

    def __len__(self) -> int:
        return len({*self.files, *self.base})

    @property
    def models(self) -> list[Model]:
        """The models that have been loaded into this store."""
        return [
            model for model in MODELS if all(name in self.files for name in model.names)
        ]

    def stored_name(self, name: str) -> str:
        """Resolve an input table alias to its loaded model table. Other names are unchanged."""
        is_view = name not in self.files and is_model_view(name, self.files)
        return TABLE_ALIASES.get(name, name) if is_view else name

    def read_files(self, name: str, files: TableFiles) -> DataFrame:
        return union_all(self.scans(name, files)).select(*files.types)

    def scans(self, name: str, files: TableFiles) -> list[DataFrame]:
        """Return a scan of each table part, including the hidden columns used for data skipping."""
        table_path = f"{self.root}/{name}"
        columns = [*files.types, *files.layout.hidden]

        def scan_part(part: TableFiles) -> DataFrame:
            if not part.folders:
                return literal_table(self.spark, [], part.schema)
            if isinstance(part.layout, Bucketed):
                return self.spark.sql(
                    databases.external_table_query(self.spark, table_path, part)
                )
            reader = self.spark.read.schema(part.schema).option("basePath", table_path)
            return reader.parquet(
                *[f"{table_path}/{folder}" for folder in part.folders]
            ).select(columns)

        return [scan_part(part) for part in files.parts()]

    def attach(self) -> None:
        """Give each loaded model a database in the session's catalog, as in ``expense.report``.

        The names follow every later change that this application publishes to the store. They are
        taken over from any other store that had them.
        """
        for model in self.models:
            self._show(model)

    def offer_names(self) -> None:
        """Register models as in ``attach``, skipping any whose database name is already in use."""
        with databases.CATALOG_LOCK:
            for model in self.models:
                if databases.is_database_available(self.spark, model.name):
                    self._show(model)

    @contextmanager
    def change(
        self, validate: Callable[["Draft"], None] | None = None
    ) -> Iterator["Draft"]:
        """Stage writes and commit them on exit, unless the block or ``validate`` raises.

        Only a validated transaction may write to a loaded model through its input table names.
        """
        with JobPool(self.spark) as pool:
            draft = Draft(self, pool, is_checked=validate is not None)
            yield draft
            files = draft.finish()
        if validate:
            validate(draft)
        tables = {name: table.to_json() for name, table in files.items()}
        manifest_json = json.dumps({"tables": tables, "marks": draft.marks}, indent=1)
        version = self.version + 1
        if not publish_text(
            self.spark, f"{self.root}/_versions/{version:010d}.json", manifest_json
        ):
            raise ConcurrentChange(f"Version {version} of {self.root} exists already")
        self._follow(version, json.loads(manifest_json))
        self._move_names(draft.written)

    def _follow(self, version: int, manifest: dict) -> None:
        self.version, self.marks = version, manifest["marks"]
        self.files = {
            name: TableFiles.from_json(entry)
            for name, entry in manifest["tables"].items()
        }

    def _move_names(self, written_tables: list[str]) -> None:
        for model in (
            model for model in self.models if set(model.names) & set(written_tables)
        ):
            with databases.CATALOG_LOCK:
                if databases.get_store_root(self.spark, model.name) == self.root:
                    self._show(model)

    def _show(self, model: Model) -> None:
        tables = {name: self.files[name] for name in model.names}
        databases.register_store_views(self.spark, model.name, self.root, tables)


class Draft(Mapping[str, DataFrame]):
    """The uncommitted next version of a ``store``. Writes to different tables run concurrently.

    Reading a table blocks until its write finishes, so staged data can be validated before commit.
    """

    def __init__(self, store: Store, pool: JobPool, is_checked: bool = False):
        self.store = store
        self.root = store.root
        self.marks = dict(store.marks)
        self._pool = pool
        self._is_checked = is_checked
        self._writes: dict[str, Future[TableFiles]] = {}
        self._upsert_keys: dict[str, list[str] | None] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if files := self.files_of(name):
            return self.store.read_files(name, files)
        return (
            view(name, self)
            if is_model_view(name, self.store.files)
            else self.store[name]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._writes or name in self.store

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self._writes, *self.store]))

    def __len__(self) -> int:
        return len({*self._writes, *self.store})

    @property
    def written(self) -> list[str]:
        return list(self._writes)

    def stored_name(self, name: str) -> str:
        return self.store.stored_name(name)

    def files_of(self, name: str) -> TableFiles | None:
        return (
            self._writes[name].result()
            if name in self._writes
            else self.store.files.get(name)
        )

    def difference(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return a stored table's rows in the (removed, added) directories of this transaction."""
        old_files = self.store.files[name]
        new_files = self.files_of(name)
        removed = old_files.without(new_files.folders)
        added = new_files.without(old_files.folders)
        return self.store.read_files(name, removed), self.store.read_files(name, added)

    def rewrites(self, name: str) -> bool:
        """Return whether this transaction replaces all of a stored table's directories."""
        return set(self.store.files[name].folders).isdisjoint(
            self.files_of(name).folders
        )

    def keeps_keys(self, name: str, key_cols: Iterable[str]) -> bool:
        """Return whether a table's only write is an upsert on ``key_cols``, so no key is lost."""
        return self._upsert_keys.get(name) == list(key_cols)

    def create(self, name: str, types: dict[str, str]) -> None:
        """Create an empty table with the given column types, replacing any existing table."""
        self._start(
            name,
            lambda _, old_files: TableFiles(
                types, [], _resolve_layout(types, old_files)
            ),
        )

    def replace(self, name: str, df: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the table with ``df``, using ``layout`` if given or else its current layout."""

        def write(stored_name: str, old_files: TableFiles | None) -> TableFiles:
            return self._write(
                stored_name, df, layout or _resolve_layout(dict(df.dtypes), old_files)
            )

        self._start(name, write)

    def replace_partitions(
        self, name: str, df: DataFrame, layout: Partitioned | IdRanges, values: Iterable
    ) -> None:
        """Overwrite the partitions for the given dates or numbers, even those absent from ``df``.

        Rows that belong to other partitions are appended.
        """
        self._start(
            name,
            lambda stored_name, old_files: self._write_over(
                stored_name, old_files, df, layout, values
            ),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows in new directories without rewriting existing data."""

        def write(stored_name: str, old_files: TableFiles | None) -> TableFiles:
            old_files = self._files_to_extend(stored_name, old_files, df)
            return replace(
                old_files,
                folders=old_files.folders
                + self._write(stored_name, df, old_files.layout).folders,
            )

        self._start(name, write)

    def upsert(
        self, name: str, df: DataFrame, key_cols: list[str], layout: Layout = Layout()
    ) -> None:
        """Upsert rows on ``key_cols``. ``layout`` applies only if the table has no layout yet."""

        def write(stored_name: str, old_files: TableFiles | None) -> TableFiles:
            if old_files is None and stored_name in self.store.base:
                return self._write(
                    stored_name,
                    upsert_rows(self.store.base[stored_name], df, key_cols),
                    layout,
                )
            old_files = self._files_to_extend(stored_name, old_files, df)
            return self._rewrite(
                stored_name,
                old_files,
                df,
                lambda target_df: upsert_rows(target_df, df, key_cols),
                layout,
            )

        self._start(name, write, upsert_key=key_cols)

    def remove(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows of a stored table that match any of the distinct keys in ``keys_df``."""

        def exclude_keys(target_df: DataFrame) -> DataFrame:
            return lookup(target_df, keys_df, keys_df.columns, "left_anti")

        self._start(
            name,
            lambda stored_name, old_files: self._rewrite(
                stored_name, old_files, keys_df, exclude_keys, Layout()
            ),
        )

    def finish(self) -> dict[str, TableFiles]:
        return {
            **self.store.files,
            **{name: self.files_of(name) for name in self._writes},
        }

    def _start(
        self,
        name: str,
        write: Callable[[str, TableFiles | None], TableFiles],
        upsert_key: list[str] | None = None,
    ) -> None:
        stored_name = self.stored_name(name) if self._is_checked else name
        if stored_name not in self.store.files and is_model_view(
            stored_name, self.store.files
        ):
            raise ChangeRefused(
                f"{name} shows a loaded model, which only guarded changes alter"
            )
        self._upsert_keys[stored_name] = (
            None if stored_name in self._writes else upsert_key
        )
        self._writes[stored_name] = self._pool.submit(
            write, stored_name, self.files_of(stored_name)
        )

    def _files_to_extend(
        self, name: str, old_files: TableFiles | None, df: DataFrame
    ) -> TableFiles:
        """Return the append or upsert target's files, copying the base table on first write."""
        if old_files is None and name in self.store.base:
            old_files = self._write(name, self.store.base[name], Layout())
        if old_files and old_files.types != dict(df.dtypes):
            raise ValueError(
                f"{name} has the columns {old_files.types}, not {dict(df.dtypes)}"
            )
        return old_files or TableFiles(dict(df.dtypes), [])

    def _rewrite(
        self,
        name: str,
        old_files: TableFiles,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        default_layout: Layout,
    ) -> TableFiles:
        """Rewrite the ID range partitions that contain the keys, falling back to a full rewrite."""
        layout = default_layout if old_files.layout == Layout() else old_files.layout
        if not (
            isinstance(old_files.layout, IdRanges) and layout.key in keys_df.columns
        ):
            return self._write(
                name, transform(self.store.read_files(name, old_files)), layout
            )
        affected_ranges, [scan] = layout.touched_by(keys_df), self.store.scans(
            name, old_files
        )
        target_df = scan.where(layout.is_among(affected_ranges)).select(
            *old_files.types
        )
        return self._write_over(
            name, old_files, transform(target_df), layout, affected_ranges
        )

    def _write_over(
        self,
        name: str,
        old_files: TableFiles | None,
        df: DataFrame,
        layout: Partitioned | IdRanges,
        values: Iterable,
    ) -> TableFiles:
        if old_files and old_files.layout != layout:
            raise ValueError(f"{name} is stored as {old_files.layout}, not as {layout}")
        replaced_partitions = {f"{layout.column}={value}" for value in values}
        retained_folders = [
            folder
            for folder in (old_files.folders if old_files else [])
            if folder.split("/")[1] not in replaced_partitions
        ]
        new_files = self._write(name, df, layout)
        return replace(new_files, folders=retained_folders + new_files.folders)

    def _write(self, name: str, df: DataFrame, layout: Layout) -> TableFiles:
        return TableFiles(
            dict(df.dtypes), layout.write(df, f"{self.root}/{name}"), layout
        )


def _resolve_layout(types: dict[str, str], old_files: TableFiles | None) -> Layout:
    """Return the existing layout if the schema is unchanged, otherwise the default layout."""
    return old_files.layout if old_files and old_files.types == types else Layout()


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return all rows of ``updates_df`` plus the target rows that have no matching key in it."""
    return (
        target_df.join(updates_df, key_cols, "left_anti")
        .unionByName(updates_df)
        .select(target_df.columns)
    )


def open_store(spark: SparkSession, source: Source, target: str | None) -> Store:
    """Open a store at ``target`` or a new scratch path, with the source tables as its base."""
    return Store(
        spark, target or new_scratch_path(spark, "store"), open_tables(spark, source)
    )
