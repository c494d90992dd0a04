from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyhouse.errors import ConcurrentChange
from tallyhouse.plans.arrange import compact_files
from tallyhouse.sources import Store, folders
from tallyhouse.sources.layouts import IdRanges, Layout, Partitioned
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows, values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "key int, value string")


@pytest.fixture
def store(spark, target, pairs):
    return Store(spark, target, base={"items": pairs((1, "base"), (2, "base"))})


def test_tables_and_marks_are_committed_atomically(spark, store, target, pairs):
    with store.change() as txn:
        txn.replace("a", pairs((1, "a")))
        txn.replace("b", pairs())
        txn.marks["step"] = 1
        assert txn["a"].count() == 1
        assert list(Store(spark, target)) == []
    reopened = Store(spark, target)
    assert (sorted(reopened), reopened.marks) == (["a", "b"], {"step": 1})
    assert reopened["b"].dtypes == pairs().dtypes


def test_failed_write_commits_nothing(spark, store, target, pairs):
    with store.change() as txn:
        txn.replace("items", pairs((1, "old")))
    failing_df = store["items"].withColumn(
        "value", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"), store.change() as txn:
        txn.replace("other", pairs((1, "new")))
        txn.replace("items", failing_df)
    for reader in (store, Store(spark, target)):
        assert list(reader) == ["items"]
        assert_rows(reader["items"], [(1, "old")])


def test_overwriting_table_from_itself_preserves_reader_snapshot(store):
    with store.change() as txn:
        txn.replace("items", store["items"])
    snapshot_df = store["items"]
    with store.change() as txn:
        txn.replace("items", snapshot_df.where("key = 2"))
    assert (snapshot_df.count(), store["items"].count()) == (2, 1)


def test_append_preserves_existing_files(store, pairs):
    with store.change() as txn:
        txn.append("items", pairs((3, "new")))
    existing_files = set(store["items"].inputFiles())
    with store.change() as txn:
        txn.append("items", pairs((3, "new")))
    assert existing_files < set(store["items"].inputFiles())
    assert_rows(store["items"], [(1, "base"), (2, "base"), (3, "new"), (3, "new")])


def test_appends_add_folders_until_compaction(store, pairs):
    for key in range(3, 8):
        with store.change() as txn:
            txn.append("items", pairs((key, "new")))
    assert len(store.files["items"].folders) == 6
    assert values(compact_files(store), "table_name") == ["items"]
    assert len(store.files["items"].folders) == 1 and compact_files(store).isEmpty()
    assert values(store["items"], "key") == list(range(1, 8))


def test_append_rejects_schema_mismatch(store, pairs):
    with pytest.raises(ValueError, match="columns"), store.change() as txn:
        txn.append("items", pairs((3, "new")).withColumn("key", lit("three")))


@pytest.mark.parametrize("layout, kept", [(Layout(), 0), (IdRanges("key", 2), 1)])
def test_upsert_rewrites_only_affected_id_ranges(store, pairs, layout, kept):
    expected = {1: "base", 2: "base"}
    folders_per_version = []
    for key, value in [(2, "a"), (3, "b"), (2, None), (4, "d")]:
        with store.change() as txn:
            txn.upsert("items", pairs((key, value)), ["key"], layout)
        expected[key] = value
        folders_per_version.append(set(store.files["items"].folders))
        assert_rows(store["items"], expected.items())
    assert len(set.intersection(*folders_per_version)) == kept


def test_replace_partitions_preserves_other_partitions(spark, store):
    def make_facts(*rows):
        return literal_table(spark, rows, "month date, value int")

    monthly_layout = Partitioned("month")
    with store.change() as txn:
        txn.replace(
            "facts", make_facts((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)), monthly_layout
        )
    with store.change() as txn:
        txn.replace_partitions(
            "facts", make_facts((FEBRUARY, 20)), monthly_layout, [FEBRUARY, MARCH]
        )
    assert_rows(store["facts"], [(JANUARY, 1), (FEBRUARY, 20)])


def test_second_concurrent_writer_is_rejected(spark, store, target, pairs):
    stale_store = Store(spark, target)
    with store.change() as txn:
        txn.replace("items", pairs((1, "first")))
    with pytest.raises(ConcurrentChange), stale_store.change() as txn:
        txn.replace("items", pairs((1, "second")))
    assert_rows(Store(spark, target)["items"], [(1, "first")])


def test_scratch_tables_are_written_to_checkpoint_dir(spark, pairs):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = folders.materialize(pairs((1, "a"))).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_scope_removes_only_its_own_tables(pairs):
    outer_df = folders.materialize(pairs((1, "a")))
    with folders.scratch_scope():
        [scoped_file] = folders.materialize(outer_df).inputFiles()
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert_rows(folders.materialize(outer_df), [(1, "a")])


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.tallyhouse.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        folders.shared_folder(spark)
