"""Jobs that run each corpus operator on its full table with production settings.

``source`` is a folder of ``<table>.parquet`` or a mapping from table names to DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_extract, when

from tallyhouse.llm.addresses import extract_path, extract_site
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.divergence import audit_sources
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.pieces import encode_texts
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substrings import remove_duplicate_passages
from tallyhouse.llm.tables import assign_fold, read_table
from tallyhouse.llm.tokens import tokenize_pieces
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.url_filter import classify_urls
from tallyhouse.llm.vector_search import (
    build_approximation_index,
    quantise_embeddings,
    top_k,
)
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.tables import Source, literal_table

# URL allow/block rules, as (verdict, host, path).
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def document_quality(
    spark: SparkSession, source: Source, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality from its text and its site's reputation.

    If a document's source is a URL, use its host and first path directory. Otherwise, use the
    source itself as the host and the document's language as the path.
    """
    source_col = col("source")
    is_url = source_col.contains("://")
    host = when(is_url, extract_site(source_col)).otherwise(source_col)
    first_dir = regexp_extract(extract_path(source_col), "^/([^/]*)/", 1)
    path = when(is_url, first_dir).otherwise(col("lang"))
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return score_quality(docs, labels, host, path, threshold)


def url_verdicts(
    spark: SparkSession, source: Source, use_blocklist: bool = False
) -> DataFrame:
    """Allow or block each page using the crawl rules and, optionally, the blocked_urls table."""
    rules = literal_table(
        spark, CRAWL_RULES, "verdict string, host string, path string"
    )
    blocklist = read_table(spark, source, "blocked_urls") if use_blocklist else None
    return classify_urls(read_table(spark, source, "pages"), rules, blocklist)


def document_toxicity(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% holdout set are never used."""
    docs = read_table(spark, source, "documents")
    held_out = assign_fold() == 0
    model = fit_toxicity(docs, read_table(spark, source, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "n_clauses",
        "worst_clause",
    )


def page_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Identify each page's language, using a trigram model fitted on all documents."""
    model = fit_language_model(read_table(spark, source, "documents"))
    return identify_languages(read_table(spark, source, "pages"), model)


def near_duplicates(
    spark: SparkSession, source: Source, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    return near_duplicate_groups(docs, shingle_words, max_distance)


def packing_plan(
    spark: SparkSession,
    source: Source,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Assign each document piece to a training sequence, with a checksum of its token ids."""
    pieces = tokenize_pieces(
        read_table(spark, source, "documents"), max_tokens, tokenizer_file
    )
    return pack_pieces(with_checksums(pieces), max_tokens)


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def training_sequences(
    spark: SparkSession,
    source: Source,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack every document as ``packing_plan`` does, and return the sequences' token ids."""
    pieces = tokenize_pieces(
        read_table(spark, source, "documents"), max_tokens, tokenizer_file
    )
    return assemble_sequences(pack_pieces(pieces, max_tokens))


def nearest_vectors(
    spark: SparkSession, source: Source, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the k highest inner products for each vector whose id is divisible by query_every."""
    vectors = materialize(quantise_embeddings(read_table(spark, source, "embeddings")))
    return top_k(
        build_approximation_index(vectors),
        vectors.where(col("vec_id") % query_every == 0),
        k,
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with values changed."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_passages(
    spark: SparkSession, source: Source, window_words: int = 50
) -> DataFrame:
    """Count the words each document duplicates from an earlier one, and hash the remaining text."""
    kept_words_sql = (
        r"array_remove(split(coalesce(document.text, ''), '[ \\t-\\r]+'), '') AS kept"
    )
    return (
        remove_duplicate_passages(read_table(spark, source, "documents"), window_words)
        .selectExpr("document.doc_id", "n_removed", kept_words_sql)
        .selectExpr(
            "doc_id",
            "size(kept) + n_removed AS n_words",
            "n_removed",
            "sha2(array_join(kept, ' '), 256) AS kept_sha256",
        )
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document with a recurrent language model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, source, "documents"), held_out=assign_fold() == 1
    )


def phrase_collocations(
    spark: SparkSession, source: Source, top: int = 2000, min_count: int = 100
) -> DataFrame:
    """Return the strongest collocations of two to five words for each language."""
    return mine_collocations(read_table(spark, source, "documents"), top, min_count)


def source_divergence(
    spark: SparkSession, source: Source, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Measure the divergence between sources' term distributions, and list distinctive terms."""
    return audit_sources(
        read_table(spark, source, "documents"), min_documents, top_terms
    )


def piece_round_trip(
    spark: SparkSession, source: Source, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    return encode_texts(
        read_table(spark, source, "documents"), model_file, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
