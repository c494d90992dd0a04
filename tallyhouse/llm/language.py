"""Language identification for web pages, combining text, markup and URL signals."""

import html
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.addresses import extract_site
from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_batches,
    from_binary_array,
    to_list_array,
    map_chunks,
    map_tasks,
    numbers,
    counts_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.priors import with_group_priors
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text
from tallyhouse.llm.words import lookup_word_indices, hash_ids
from tallyhouse.sources.folders import materialize

UNDETERMINED = "und"

# Number of hash buckets for byte trigrams, and number of languages scored per pass over the
# pages. Together they cap the model shard sent to each task at 32 MiB.
BUCKETS = 1 << 15
LANGUAGES_PER_PASS = 256

# Prior pseudo-counts: without crawl data, a declared language is assumed right 9 times out of 10.
_DECLARED_RIGHT, _DECLARED_WRONG = 9.0, 1.0

_HTML_LANG_PATTERN = r"""(?is)<html\b[^>]*?[\s:]lang\s*=\s*["']?\s*(?P<code>[a-z]+)"""
_META_LANG_PATTERN = r"""(?is)<meta\b[^>]*content-language[^>]*?\bcontent\s*=\s*["']?\s*(?P<code>[a-z]+)"""

# Match comments and boilerplate elements with their content, then any remaining tag.
_BOILERPLATE_TAGS = ("script", "style", "nav", "aside", "footer")
_MARKUP_PATTERN = "(?is)<!--.*?-->|{}|<[^>]*>".format(
    "|".join(rf"<{tag}\b.*?</{tag}\s*>" for tag in _BOILERPLATE_TAGS)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the trigram buckets, with one row for each of ``languages``."""

    languages: Sequence[str]
    log_chances: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a byte trigram model on all ``docs`` (doc_id, text, lang), for any number of languages.

    Rows are deduplicated by id, and rows without a language are ignored.
    """
    labelled = deduplicate_by_key(docs).select(
        expr("lower(trim(lang)) AS lang"), sanitise_text()
    )
    labelled = labelled.where("lang != ''")
    totals = (
        map_tasks(labelled, _count_trigrams, "lang string, bucket int, uses bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages) or 1, BUCKETS))
    counts[
        lookup_word_indices(totals["lang"], languages), numbers(totals["bucket"])
    ] = numbers(totals["uses"])
    # Smooth all languages with the same floor, so that an unseen trigram favours none of them.
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / BUCKETS
    )
    return LanguageModel(languages or [UNDETERMINED], np.log(probs).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language for each of ``pages`` (page_id, url, html) by Bayes' rule.

    The posterior is the product of three factors: the likelihood of the page's full text; the
    likelihood of its declared language, based on how often declarations match the text in this
    crawl; and a prior from the other pages on its host, shrunk toward its domain, then its
    top-level domain (such as ``de``), then the whole crawl. The text dominates for long pages,
    and the other signals dominate when the text is short or missing.

    Returns page_id, lang, confidence (its posterior), text_lang (from the text alone; null
    without letters), declared_lang (null if none), suffix and site_lang (from the prior alone).
    A null html or url contributes no evidence, nor does a declared language unknown to the model.
    Ties are broken alphabetically. A model without languages predicts ``und``.
    """
    host = extract_site(col("url"))
    pages_with_host = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id"
    ).select("page_id", host.alias("host"), sanitise_text("html"))
    scored = materialize(_with_text_probabilities(pages_with_host, model))

    languages = array(*map(lit, model.languages))
    declared_index = coalesce(array_position(languages, col("declared_lang")), lit(0))
    markup_probs = _declaration_likelihoods(
        scored.select(declared_index.alias("declared"), "text"), model
    )[declared_index]
    evidence = scored.withColumns(
        {
            "shares": _combine_probabilities(col("text"), markup_probs),
            "suffix": substring_index("host", ".", -1),
            "domain": substring_index("host", ".", -2),
        }
    )

    def predict_language(probs_col: str) -> Column:
        return languages[array_position(probs_col, array_max(probs_col)) - 1]

    return (
        with_group_priors(
            evidence, ["suffix", "domain", "host"], len(model.languages), "page_id"
        )
        .withColumn("posterior", _combine_probabilities(col("shares"), col("prior")))
        .select(
            "page_id",
            predict_language("posterior").alias("lang"),
            array_max("posterior").alias("confidence"),
            when(col("worded"), predict_language("text")).alias("text_lang"),
            "declared_lang",
            "suffix",
            predict_language("prior").alias("site_lang"),
        )
    )


def _with_text_probabilities(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's declared_lang, whether it has words, and its text-based probabilities."""
    schema = "page_id bigint, host string, declared_lang string, worded boolean, fits array<double>"
    split_indices = range(LANGUAGES_PER_PASS, len(model.languages), LANGUAGES_PER_PASS)
    shards = np.split(model.log_chances, split_indices)

    def append_scores(scores: DataFrame, shard_scores: DataFrame) -> DataFrame:
        joined = scores.join(
            shard_scores.selectExpr("page_id", "fits AS further"), "page_id"
        )
        return joined.withColumn("fits", concat("fits", "further")).drop("further")

    passes = (
        map_chunks(pages, partial(_score_pages, shard), schema, "html")
        for shard in shards
    )
    exp_sql = "transform(array(array_max(fits)), best -> transform(fits, fit -> exp(fit - best)))[0]"
    return (
        reduce(append_scores, passes)
        .withColumn("text", _normalised(expr(exp_sql)))
        .drop("fits")
    )


def _combine_probabilities(left_probs: Column, right_probs: Column) -> Column:
    return _normalised(zip_with(left_probs, right_probs, lambda x, y: x * y))


def _normalised(weights: Column) -> Column:
    """Normalise an array so that it sums to one."""
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights, lambda x: x / total),
    )


def _declaration_likelihoods(pages: DataFrame, model: LanguageModel) -> Column:
    """Estimate P(declared language | actual language). Row 0 is for pages with no declaration."""
    n_languages = len(model.languages)
    counts = np.full(
        (n_languages + 1, n_languages), _DECLARED_WRONG / max(n_languages - 1, 1)
    )
    np.fill_diagonal(counts[1:], _DECLARED_RIGHT)
    sums = [F.sum(col("text")[index]) for index in range(n_languages)]
    for declared_index, *soft_counts in pages.groupBy("declared").agg(*sums).collect():
        counts[declared_index] += soft_counts
    likelihoods = [[1.0] * n_languages, *(counts[1:] / counts[1:].sum(axis=0)).tolist()]
    return from_json(lit(str(likelihoods)), "array<array<double>>")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigrams of the texts' letters, returning the buckets and per-text counts."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    letters = pc.replace_substring_regex(
        padded, r" ?[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+", " "
    )
    byte_lengths = numbers(pc.binary_length(letters))
    codes = from_binary_array(letters.view(pa.binary()), np.uint8).astype(np.uint32)
    buckets = (
        hash_ids(codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).astype(np.int64)
        % BUCKETS
    )
    counts = np.maximum(byte_lengths - 2, 0)
    return buckets[concat_ranges(counts_to_offsets(byte_lengths)[:-1], counts)], counts


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for chunk in split_batches(batches):
        for language in pc.unique(chunk["lang"]).to_pylist():
            buckets, _ = _hash_trigrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            totals[language] += np.bincount(buckets, minlength=BUCKETS)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield {
            "lang": [language] * len(buckets),
            "bucket": buckets,
            "uses": counts[buckets],
        }


def _score_pages(log_chances: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    texts = numbers(pc.replace_substring_regex(chunk["html"], _MARKUP_PATTERN, " "))
    buckets, counts = _hash_trigrams(pa.array(map(html.unescape, texts), pa.string()))
    row_ids = np.repeat(np.arange(len(chunk)), counts)
    # Divide by 3 because each byte appears in three overlapping trigrams.
    scores = (
        np.array(
            [np.bincount(row_ids, row[buckets], len(chunk)) for row in log_chances]
        ).T
        / 3
    )
    lang_codes = [
        pc.struct_field(pc.extract_regex(chunk["html"], pattern), "code")
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    ]
    return {
        "page_id": chunk["page_id"],
        "host": chunk["host"],
        "declared_lang": pc.ascii_lower(pc.coalesce(*lang_codes)),
        "worded": counts > 0,
        "fits": to_list_array(scores.ravel(), np.full(len(chunk), len(log_chances))),
    }
