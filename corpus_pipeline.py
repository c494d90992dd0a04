"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages except the last return
documents with the same columns as their input. Rows with a null doc_id are dropped, the rest are
deduplicated by doc_id, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm import jobs
from tallyhouse.llm.bloom import drop_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substrings import remove_duplicate_passages
from tallyhouse.llm.tables import deduplicate_by_key, read_table
from tallyhouse.llm.tokens import tokenize_pieces
from tallyhouse.sources import Store
from tallyhouse.sources.folders import (
    new_scratch_path,
    locate,
    materialize,
    scratch_scope,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words."""
    tables = {"documents": docs, "labels": read_table(spark, sf_dir, "labels")}
    return drop_documents(
        deduplicate_by_key(docs), jobs.document_quality(spark, tables).where("NOT keep")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate group. Texts with no words form one group."""
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return drop_documents(
        deduplicate_by_key(docs), groups.where("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents with all their words removed are dropped. Documents with nothing removed are
    unchanged, even if empty. ``n_chars`` is updated only if the input has that column.
    """
    has_removals = col("n_removed") > 0
    text = col("document.text")
    document = col("document")
    if "n_chars" in docs.columns:
        n_chars = when(has_removals, length(text)).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    deduplicated = remove_duplicate_passages(docs, window_words=50).where(
        ~has_removals | text.rlike(r"\S")
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(deduplicate_by_key(docs), contamination.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence of at most 2048 tokens.

    A null or empty text yields one piece containing only the end token. Texts longer than a
    sequence are split.
    """
    return jobs.packing_plan(spark, {"documents": docs})


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packing plan.

    Positions in the plan refer to the texts after passage removal. If ``target`` is set, those
    texts are published there as ``documents``, together with ``packing_plan`` and the token ids in
    ``training_sequences``.
    """
    if target is None:
        return _run_stages(spark, sf_dir, STAGES)
    docs = _run_stages(spark, sf_dir, STAGES[:-1])
    store = Store(spark, target)
    with scratch_scope(), store.change() as transaction:
        transaction.replace("documents", docs)
        packed = materialize(pack_pieces(tokenize_pieces(docs)))
        transaction.replace("packing_plan", jobs.with_checksums(packed))
        transaction.replace("training_sequences", assemble_sequences(packed))
    return store["packing_plan"]


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    """Checkpoint each stage's output to shared storage, then delete the previous checkpoint."""
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in stages:
        output_dir = new_scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_dir)
        file_system, path = locate(spark, output_dir)
        file_system.deleteOnExit(path)
        if previous_path is not None:
            file_system.delete(previous_path, True)
        docs = spark.read.schema(result.schema).parquet(output_dir)
        previous_path = path
    return docs
