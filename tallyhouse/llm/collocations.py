"""Find the top-scoring collocations per language using best-first branch and bound."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    expr,
    lit,
    make_valid_utf8,
    row_number,
)

from tallyhouse.llm.batches import numbers
from tallyhouse.llm.phrase_counts import (
    AFTER,
    BEFORE,
    ITSELF,
    PhraseTrie,
    TokenizedCorpus,
)
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.tables import literal_table

# Maximum phrases visited per pass; the rest are deferred to the next pass. Tasks receive them as a
# trie of word keys. A five-word phrase needs at most 15 nodes of 24 bytes, giving 90 MiB in total.
MAX_PHRASES_PER_PASS = 1 << 18

# Factor by which each pass lowers the score bound of the phrases it visits.
BOUND_STEP = 8

_SCORED_SCHEMA = (
    "lang string, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
)


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    max_visits: int = MAX_PHRASES_PER_PASS,
) -> DataFrame:
    """Return the ``top`` phrases for each language in ``docs`` (doc_id, text, lang).

    Text is tokenised on spaces and tabs, with A-Z lowercased. Phrases never span punctuation or
    line breaks. A candidate has 2 to ``max_words`` words and occurs a >= ``min_count`` times,
    including overlaps. A split into two parts that occur l and r times among the language's n words
    scores floor(1000 a n / (l r)). The lowest-scoring split is used, with ties going to the first.
    A candidate is dropped if a longer one contains it and has ``nested_percent`` of its count.

    Phrases are extended to the right from single words. Since a <= r, 1000 n / l is an upper bound
    on the score of any phrase whose prefix occurs l times. Each pass over the corpus visits the
    frontier phrases with the highest bounds, filters and scores them, and adds their frequent
    extensions to the frontier. Phrases whose bound is below their language's top-k cutoff are
    pruned, which skips the many extensions of common words. The result equals an exhaustive search.

    Returns lang, rank (1-based, by score descending, then a descending, then phrase bytes), phrase,
    a, l, r, n and score. A null lang becomes ``und``. Null and empty texts contribute no words.
    """
    if min(top, min_count, max_visits) < 1:
        raise ValueError("top, min_count and max_visits must be at least 1")
    spark = docs.sparkSession
    lang = coalesce(make_valid_utf8("lang"), lit("und"))
    corpus = TokenizedCorpus(
        deduplicate_by_key(docs).select(lang.alias("lang"), sanitise_text()), min_count
    )
    # Each frontier row stores a phrase's word keys and the counts of all its prefixes.
    frontier = materialize(
        lookup(corpus.words, corpus.sizes, "lang").selectExpr(
            "lang", "n", "word AS phrase", "array(key) AS keys", "array(uses) AS counts"
        )
    )
    top_phrases = _rank_top_phrases(literal_table(spark, [], _SCORED_SCHEMA), top)
    threshold = 0

    while threshold := _next_count_threshold(frontier, threshold, max_visits):
        selected = frontier.where(col("counts")[0] <= threshold)
        selected = (
            selected.select("keys", element_at("counts", -1))
            .limit(max_visits)
            .toArrow()
        )
        phrases, uses = (column.combine_chunks() for column in selected.columns)
        trie = PhraseTrie(phrases)
        count_slack = _extension_count_thresholds(
            trie, numbers(uses), min_count, max_words, nested_percent
        )
        node_counts = corpus.count(trie, count_slack)

        nodes = spark.createDataFrame(pa.table({"keys": phrases, "nodes": trie.nodes}))
        frontier = materialize(frontier.join(broadcast(nodes), "keys", "left"))
        visited = frontier.where("nodes IS NOT NULL").withColumn(
            "node", col("nodes")[0]
        )
        scored = _score_candidates(
            _filter_nested_candidates(visited, node_counts, nested_percent), node_counts
        )
        top_phrases = materialize(
            _rank_top_phrases(top_phrases.drop("rank").union(scored), top)
        )
        unvisited = frontier.where("nodes IS NULL").drop("nodes")
        extensions = _extend_phrases(visited, node_counts, corpus.words)
        frontier = materialize(
            _prune_by_score_bound(unvisited.unionByName(extensions), top_phrases, top)
        )
    return top_phrases


def _next_count_threshold(
    frontier: DataFrame, previous_threshold: int, max_visits: int
) -> int:
    """Return the maximum first-word count to visit in the next pass, or 0 if the frontier is empty.

    The first word is the most frequent prefix, so its count orders the bounds within a language.
    A corpus of n words has fewer than sqrt(2n) distinct counts, so they are safe to collect.
    """
    histogram = (
        frontier.groupBy(col("counts")[0].alias("level"))
        .count()
        .toArrow()
        .sort_by("level")
    )
    if not len(histogram):
        return 0
    histogram, num_phrases = map(numbers, histogram.columns)
    max_within_budget = histogram[np.cumsum(num_phrases) <= max_visits].max(
        initial=histogram[0]
    )
    return int(
        min(max_within_budget, BOUND_STEP * max(previous_threshold, histogram[0]))
    )


def _extension_count_thresholds(
    trie: PhraseTrie,
    uses: np.ndarray,
    min_count: int,
    max_words: int,
    nested_percent: int,
) -> dict[int, np.ndarray]:
    """Return, per side and node, how far a relevant extension's count may be below the phrase's.

    A right extension is relevant if it is a candidate, and a left extension if it causes the phrase
    to be dropped as nested.
    """
    nodes = numbers(pc.list_element(trie.nodes, 0))
    lengths = numbers(trie.nodes.value_lengths())
    min_nested_count = np.maximum(min_count, -(-nested_percent * uses // 100))
    before, after = np.full((2, trie.size), -1)
    before[nodes] = np.where(
        (lengths > 1) & (lengths < max_words), uses - min_nested_count, -1
    )
    after[nodes] = np.where(lengths < max_words, uses - min_count, -1)
    return {BEFORE: before, AFTER: after}


def _filter_nested_candidates(
    visited: DataFrame, node_counts: DataFrame, nested_percent: int
) -> DataFrame:
    """Drop candidates subsumed by a longer phrase and return the rest with their count ``a``.

    Checking one-word extensions is enough, as no longer containing phrase can be more frequent.
    """
    extensions = node_counts.where(col("side") != ITSELF)
    return (
        visited.where("size(keys) > 1")
        .withColumn("a", element_at("counts", -1))
        .join(
            extensions.groupBy("node").agg(F.max("uses").alias("longer")),
            "node",
            "left",
        )
        .where(f"(100 * longer >= {nested_percent:d} * a) IS NOT TRUE")
    )


def _score_sql(a: str, left: str, right: str) -> str:
    """Build SQL for floor(1000 a n / (l r)). Intermediate products may have up to 38 digits."""
    return f"CAST(n AS decimal(20)) * 1000 * {a} DIV (CAST({left} AS decimal(20)) * {right})"


def _score_candidates(candidates: DataFrame, node_counts: DataFrame) -> DataFrame:
    suffix_counts = node_counts.where(col("side") == ITSELF).selectExpr(
        "node", "uses AS r"
    )
    splits = candidates.withColumn(
        "k", expr("explode(sequence(1, size(keys) - 1))")
    ).withColumns({"l": expr("counts[k - 1]"), "node": expr("nodes[k]")})
    return (
        splits.join(suffix_counts, "node")
        .groupBy("lang", "phrase", "a", "n")
        .agg(
            expr(
                f"min(struct({_score_sql('a', 'l', 'r')} AS score, k, l, r)) AS lowest"
            )
        )
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )


def _rank_top_phrases(settled: DataFrame, top: int) -> DataFrame:
    """Rank the scored phrases and keep the ``top`` for each language.

    Each window partition has at most ``top`` rows plus the phrases visited in one pass.
    """
    window = Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    rank = row_number().over(window).cast("bigint").alias("rank")
    return settled.select("lang", rank, *settled.columns[1:]).where(col("rank") <= top)


def _extend_phrases(
    visited: DataFrame, node_counts: DataFrame, words: DataFrame
) -> DataFrame:
    next_words = lookup(
        node_counts.where(col("side") == AFTER), words.select("key", "word"), "key"
    )
    return lookup(next_words, visited, "node").selectExpr(
        "lang",
        "n",
        "concat(phrase, ' ', word) AS phrase",
        "array_append(keys, key) AS keys",
        "array_append(counts, uses) AS counts",
    )


def _prune_by_score_bound(
    phrases: DataFrame, top_phrases: DataFrame, top: int
) -> DataFrame:
    """Drop phrases whose score upper bound is strictly below their language's top-k cutoff."""
    cutoffs = top_phrases.where(col("rank") == top).selectExpr(
        "lang", "score AS needed"
    )
    upper_bound = _score_sql("1", "counts[0]", "1")
    is_below_cutoff = expr(f"{upper_bound} < needed").eqNullSafe(True)
    return (
        lookup(phrases, cutoffs, "lang", "left").where(~is_below_cutoff).drop("needed")
    )
