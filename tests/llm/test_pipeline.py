import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.llm.jobs import packing_plan
from tallyhouse.sources import Store
from tallyhouse.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows, values

PASSAGE, ITEM = prose(500, 70), prose(501, 30)

TEXTS = {
    **{n: prose(n, 100 + 10 * n) for n in range(20)},
    **{n: prose(n).upper().replace(" ", "!! ") for n in range(20, 30)},
    30: prose(30, 3000),
    31: prose(30, 3000) + " more",
    32: f"{prose(32)}\n{PASSAGE}",
    33: f"{PASSAGE}\n{prose(33)}",
    34: PASSAGE,
    35: f"{prose(35)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 20), 0) for n in range(0, 30, 2)]
    documents(spark, TEXTS).write.parquet(f"{root}/documents.parquet")
    table(spark, "labels", labels).write.parquet(f"{root}/labels.parquet")
    table(spark, "benchmark", [(1, ITEM)]).write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_each_stage_removes_only_expected_content(spark, folder):
    docs, expected_texts = documents(spark, TEXTS), dict(TEXTS)
    removed_ids_by_stage = [range(20, 30), [31], [34], [35]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        expected_texts = {
            n: text for n, text in expected_texts.items() if n not in removed_ids
        }
        if name == "substring_dedup":
            expected_texts[33] = prose(33)
        rows = collect_by_id(docs)
        assert docs.dtypes == input_dtypes
        assert {n: row.text for n, row in rows.items()} == expected_texts
        assert all(row.n_chars == len(row.text) for row in rows.values())

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "tallyhouse")
    existing_paths = set(checkpoint_dir.iterdir())
    assert set(values(corpus_pipeline.run(spark, folder), "doc_id")) == set(
        expected_texts
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_published_sequences_match_published_documents(spark, folder, target):
    corpus_pipeline.run(spark, folder, target)
    store = Store(spark.newSession(), target)
    plan = store["packing_plan"]
    recomputed_plan = packing_plan(store.spark, store)
    assert plan.columns == recomputed_plan.columns
    assert_rows(plan.drop("sequence_id"), recomputed_plan.drop("sequence_id"))
    sequences = collect_by_id(store["training_sequences"], "sequence_id")
    for piece in plan.collect():
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
    assert collect_by_id(store["documents"])[33].text == prose(33)


def test_removes_repeated_passages_without_n_chars_column(spark, folder):
    docs = documents(spark, {n: TEXTS[n] for n in (32, 33)}).select("doc_id", "text")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert_rows(deduplicated_df, [(32, TEXTS[32]), (33, prose(33))])


def test_packs_all_edge_case_rows(spark, folder):
    plan = corpus_pipeline.pack_sequences(
        spark, edge_case_documents(spark), folder
    ).collect()
    assert sorted(row.doc_id for row in plan if row.piece == 0) == sorted(
        EDGE_CASE_TEXTS
    )
    assert [row.length for row in plan if row.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert max(row.offset + row.length for row in plan) == 2048


@pytest.mark.parametrize(
    "name, present, absent",
    [
        ("quality_classifier", {5, 6}, {1, 2, 3}),
        ("simhash_near_dedup", {1, 4, 5, 8}, {2, 3, 6}),
        ("substring_dedup", {1, 2, 3, 5, 8}, {6}),
        ("benchmark_decontamination", {1, 2, 3, 5, 6, 8}, set()),
    ],
)
def test_stage_preserves_schema_for_edge_case_rows(
    spark, folder, name, present, absent
):
    docs = edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = collect_by_id(result)
    assert result.dtypes == docs.dtypes
    assert present <= rows.keys() and not rows.keys() & {None, *absent}
    assert all(set(row[5:]) == {"extra"} for row in rows.values())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_table(spark, folder, stage):
    assert stage(spark, documents(spark, {}), folder).collect() == []
