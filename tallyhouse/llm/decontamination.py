"""Find benchmark questions in documents, even with other numbers, names and units filled in."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    split_batches,
    to_list_array,
    map_tasks,
    numbers,
)
from tallyhouse.llm.bitmaps import build_key_bitmap, probe_key_bitmap
from tallyhouse.llm.tables import deduplicate_by_key, sanitise_text, texts
from tallyhouse.llm.templates import (
    FIXED,
    NAME,
    NUMBER,
    UNIT,
    UNIT_NUMBERS,
    Templates,
    canonicalise,
    templates_with_punctuation,
)
from tallyhouse.llm.words import rolling_hashes, word_hashes
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize

WINDOW_WORDS = 8
MIN_WORDS = 13

# Minimum number of words needed to distinguish a question from ordinary text.
MIN_ITEM_WORDS = 5

# A window shared by more items than this is joined once per equivalence class, not once per item.
MAX_ITEMS_PER_WINDOW = 8

# Numeric binding conflicts to tolerate, since two numbers in a question can be equal by chance.
CHANCE_REPEATS = 1

# Each word starts a template window in each of the two views, plus a verbatim window in the first.
_WORD_VIEW = 0
_KEYS_PER_WORD = 3

# Additional view used to match items that are too short for a template.
_PUNCTUATION_VIEW = 2

_ITEM_COLUMNS = ("item_id", "item_words", "copies")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Flag the ``docs`` (doc_id, text) that contain an item from ``benchmark`` (item_id, text).

    Both sides are normalised to templates, and their windows of ``window_words`` words are joined
    by hash. A shorter item forms one window. A name or number may be replaced by one with a
    different word count. Windows are also joined verbatim, ignoring case, to catch copies with
    changed capitalisation. An item with spans that are mostly slots is also matched as a whole
    template, provided it has a fixed word. Items shorter than ``MIN_ITEM_WORDS`` must match in
    full, including punctuation.

    A document matches an item if a passage with consistent slots has ``min_words`` of its words,
    or all such passages together cover ``min_coverage`` of it. A verbatim run of ``min_words``
    words counts regardless of the surrounding slot values. A match is only a mention if it has
    fewer than ``MIN_ITEM_WORDS`` words or is entirely boilerplate, such as an instruction prefix
    shared by many items. Any other match is contamination.

    Items are deduplicated by text before searching. Widely shared passages are also searched once,
    and their items count as one if a document matches nothing else from them.

    Returns doc_id, contaminated, n_items (number of items contained), details of the item with the
    highest coverage, and n_mentions. The details are item_id, matched_words, coverage, first_word
    (0-based start of the match) and reparameterised (whether any slot value differs), all null for
    clean documents. Ties go to the smaller item_id. Null and empty texts are clean, as are all
    documents if the benchmark is empty.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    matches = (
        _find_aligned_passages(
            docs, _mark_shared_windows(item_windows, min_words, min_coverage), min_words
        )
        .groupBy("doc_id", *_ITEM_COLUMNS)
        .agg(
            expr("size(array_distinct(flatten(collect_set(places)))) AS matched_words"),
            expr("max(size(places)) AS longest"),
            expr("min(first_word) AS first_word"),
            expr("any(reparameterised) AS reparameterised"),
            expr("every(boilerplate) AS boilerplate"),
        )
        .withColumn("coverage", expr("matched_words / item_words"))
        .where((col("longest") >= min_words) | (col("coverage") >= min_coverage))
    )
    contains_item = expr(f"matched_words >= {MIN_ITEM_WORDS} AND NOT boilerplate")
    details = struct(
        "item_id", "matched_words", "coverage", "first_word", "reparameterised"
    )
    doc_summaries = matches.groupBy("doc_id").agg(
        F.sum(when(contains_item, col("copies"))).alias("n_items"),
        max_by(details, when(contains_item, expr("struct(coverage, ~item_id)"))).alias(
            "best"
        ),
        F.sum(when(~contains_item, col("copies"))).alias("n_mentions"),
    )
    doc_ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    return doc_ids.join(doc_summaries, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
        "coalesce(n_mentions, 0) AS n_mentions",
    )


def _find_aligned_passages(
    docs: DataFrame, item_windows: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Find document passages that align with an item token by token, ignoring slot values.

    Document windows are prefiltered map-side with a bitmap of the ``item_windows`` keys. Matches
    with the same offset between document and item form a passage. A passage is kept if its slots
    are consistent: the item's names, units and numbers map one-to-one to those in the document.
    Otherwise only its verbatim runs of ``min_words`` words are kept.

    Returns doc_id, item_id, item_words, copies, places (matched word positions in the item),
    first_word, reparameterised and boilerplate.
    """
    num_windows, shapes = item_windows.selectExpr(
        "count(*)", "collect_set((reading, size(kinds)))"
    ).first()
    doc_windows = materialize(
        map_tasks(
            texts(docs),
            partial(
                _extract_document_windows,
                list(map(tuple, shapes)),
                build_key_bitmap(item_windows, num_windows),
            ),
            "key bigint, doc_id bigint, position int, first_word int, found array<bigint>",
        )
    )
    seed_windows = item_windows.where("NOT stock").hint("shuffle_hash")
    matches = HotKeys(doc_windows, "key", "doc_id").lookup(seed_windows)
    if not (deferred_windows := item_windows.where("stock")).isEmpty():
        candidate_pairs = materialize(matches.select("doc_id", "item_id").distinct())
        candidate_windows = HotKeys(candidate_pairs, "item_id", "doc_id").lookup(
            deferred_windows
        )
        matches = matches.unionByName(
            candidate_windows.join(doc_windows, ["doc_id", "key"])
        )

    pairs_sql = """transform(kinds, (kind, i) ->
        struct(places[i] AS place, kind, expected[i] AS expected, found[i] AS found))"""
    consistent_sql = f"""NOT exists(pairs, p -> p.kind = {FIXED} AND p.expected != p.found)
        AND {_binding_conflicts_sql(NAME)} + {_binding_conflicts_sql(UNIT)} = 0
        AND {_binding_conflicts_sql(NUMBER)} <= {CHANCE_REPEATS}"""
    end_offset = min_words - 1
    run_starts_sql = f"filter(same, (place, i) -> get(same, i + {end_offset}) = place + {end_offset})"
    verbatim_positions_sql = (
        f"array_distinct(flatten(transform(runs, s -> sequence(s, s + {end_offset}))))"
    )
    return (
        matches.groupBy("doc_id", *_ITEM_COLUMNS, "reading", expr("position - start"))
        .agg(
            expr(f"array_distinct(flatten(collect_list({pairs_sql}))) AS pairs"),
            expr("min(first_word) AS first_word"),
            expr("every(boilerplate) AS boilerplate"),
        )
        .withColumn("consistent", expr(consistent_sql))
        .withColumn(
            "same", expr("sort_array(filter(pairs, p -> p.expected = p.found).place)")
        )
        .withColumn("runs", expr(run_starts_sql))
        .where(f"consistent OR reading = {_WORD_VIEW} AND size(runs) > 0")
        .selectExpr(
            "doc_id",
            *_ITEM_COLUMNS,
            f"IF(consistent, pairs.place, {verbatim_positions_sql}) AS places",
            "first_word + IF(consistent, 0, runs[0] - array_min(pairs.place)) AS first_word",
            "consistent AND exists(pairs, p -> p.expected != p.found) AS reparameterised",
            "boilerplate",
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build windows for each distinct text, with its smallest item_id and number of ``copies``."""
    items = (
        deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
        .groupBy(sanitise_text())
        .agg(F.min("item_id").alias("item_id"), count("*").alias("copies"))
    )
    return map_tasks(
        items,
        partial(_extract_item_windows, window_words),
        "key bigint, item_id bigint, item_words int, copies bigint, reading int, start int, "
        "places array<int>, kinds array<tinyint>, expected array<bigint>",
    )


def _mark_shared_windows(
    item_windows: DataFrame, min_words: int, min_coverage: float
) -> DataFrame:
    """Flag ``boilerplate`` windows, and ``stock`` windows that need not generate candidate pairs.

    A stock window is only looked up for documents that matched another window of its item, which
    avoids a many-to-many join. An item's most widely shared windows are stock as long as they are
    insufficient for a match on their own, or if another item represents its whole shared passage.
    """
    shared = (
        item_windows.groupBy("key")
        .agg(count_distinct("item_id").alias("items"))
        .where("items > 1")
    )
    if shared.isEmpty():
        return item_windows.withColumns(
            {"stock": lit(False), "boilerplate": lit(False)}
        )
    shared = materialize(HotKeys(item_windows, "key", "item_id").lookup(shared))
    join_keys = ["item_id", "start", "key"]
    by_frequency = Window.partitionBy("item_id").orderBy(desc("items"), "start", "key")
    covered_words = F.size(
        array_distinct(flatten(collect_list("places").over(by_frequency)))
    )
    below_threshold = (
        # Any more windows than this would already cover at least min_words words.
        shared.withColumn("rank", row_number().over(by_frequency))
        .where(col("rank") < _KEYS_PER_WORD * min_words)
        .withColumn("covered", covered_words)
        .where(
            (col("covered") < min_words) & (expr("covered / item_words") < min_coverage)
        )
        .selectExpr(*join_keys, "true AS stock", "false AS boilerplate")
    )
    frequent = shared.where(col("items") > MAX_ITEMS_PER_WINDOW)
    flags = (
        below_threshold.union(
            frequent.join(_classify_passages(frequent), "item_id").select(
                below_threshold.columns
            )
        )
        .groupBy(join_keys)
        .agg(expr("any(stock) AS stock"), expr("any(boilerplate) AS boilerplate"))
    )
    return materialize(item_windows.join(flags, join_keys, "left").fillna(False))


def _classify_passages(windows: DataFrame) -> DataFrame:
    """Compute the ``stock`` and ``boilerplate`` flags for each item's widely shared ``windows``.

    Items with the same windows, relative positions and slot repetition pattern match the same
    passages. The shortest item has the highest coverage, so it represents the equivalence class.
    """
    slots_sql = f"""flatten(transform(windows, w -> array_compact(zip_with(
        w.kinds, w.expected, (kind, value) -> IF(kind = {FIXED}, NULL, {_canonical_unit_sql("value")})))))"""
    signature_sql = """xxhash64(
        transform(windows, w -> struct(w.key, w.start - w.places[0])),
        transform(places, place -> place - places[0]),
        transform(slots, slot -> array_position(slots, slot)))"""
    window_struct = struct("reading", "start", "key", "places", "kinds", "expected")
    passages = (
        windows.groupBy("item_id", "item_words")
        .agg(sort_array(collect_list(window_struct)).alias("windows"))
        .withColumns({"places": flatten("windows.places"), "slots": expr(slots_sql)})
    )
    representatives = passages.groupBy(expr(signature_sql)).agg(
        expr("min(struct(item_words, item_id)).item_id AS item_id"),
        lit(False).alias("stock"),
    )
    return passages.join(representatives, "item_id", "left").selectExpr(
        "item_id",
        "stock IS NULL AS stock",
        f"item_words - size(array_distinct(places)) >= {MIN_ITEM_WORDS} AS boilerplate",
    )


def _binding_conflicts_sql(kind: int) -> str:
    """Build SQL that counts the bindings of one slot kind that violate a one-to-one mapping."""
    slots_sql = f"filter(pairs, p -> p.kind = {kind})"
    if kind == UNIT:
        normalised = f"{_canonical_unit_sql('p.expected')} AS expected, {_canonical_unit_sql('p.found')} AS found"
        slots_sql = f"transform({slots_sql}, p -> struct({normalised}))"

    def count_distinct_sql(value: str) -> str:
        return f"size(array_distinct(transform({slots_sql}, p -> {value})))"

    min_distinct_sql = (
        f"least({count_distinct_sql('p.expected')}, {count_distinct_sql('p.found')})"
    )
    return f"({count_distinct_sql('(p.expected, p.found)')} - {min_distinct_sql})"


def _canonical_unit_sql(value: str) -> str:
    """Build SQL that maps the unit hash ``value`` to an id shared by all spellings of that unit."""
    hashes = word_hashes(pa.array(list(UNIT_NUMBERS))).view(np.int64)
    entries = ", ".join(
        f"{key}L, {unit}L" for key, unit in zip(hashes, UNIT_NUMBERS.values())
    )
    return f"coalesce(try_element_at(map({entries}), {value}), {value})"


def _keys(hashes: np.ndarray, width: int, reading: int) -> np.ndarray:
    return rolling_hashes(hashes, width).view(np.int64) ^ -reading


def _gather_windows(column: np.ndarray, starts: np.ndarray, width: int) -> pa.ListArray:
    return to_list_array(
        column[starts[:, None] + np.arange(width)].ravel(), np.full(len(starts), width)
    )


def _extract_item_windows(window_words: int, batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches):
        views = (
            *canonicalise(chunk["text"]),
            templates_with_punctuation(chunk["text"]),
        )
        item_words = np.maximum(np.diff(views[_WORD_VIEW].offsets), 1)
        for reading, hashes, width, starts in _choose_windows(views, window_words):
            templates = views[reading]
            item_indices = np.searchsorted(templates.offsets, starts, "right") - 1
            yield {
                "key": _keys(hashes, width, reading)[starts],
                "item_id": numbers(chunk["item_id"])[item_indices],
                "item_words": item_words[item_indices],
                "copies": numbers(chunk["copies"])[item_indices],
                "reading": np.full(len(starts), reading),
                "start": starts - templates.offsets[item_indices],
                "places": _gather_windows(templates.places, starts, width),
                "kinds": _gather_windows(templates.kinds, starts, width),
                "expected": _gather_windows(
                    templates.values.view(np.int64), starts, width
                ),
            }


def _choose_windows(
    views: Sequence[Templates], window_words: int
) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """Yield the windows to search for as (view index, token hashes, width, start offsets)."""
    widths = range(min(MIN_ITEM_WORDS, window_words), window_words + 1)
    item_words = np.diff(views[_WORD_VIEW].offsets)
    is_short = item_words < widths.start

    def iter_whole_item_windows(reading: int, mask: np.ndarray) -> Iterator[tuple]:
        templates = views[reading]
        sizes = np.diff(templates.offsets)
        for size in np.unique(sizes[mask & (sizes > 0)]).tolist():
            yield reading, templates.symbols, size, templates.offsets[:-1][
                mask & (sizes == size)
            ]

    yield from iter_whole_item_windows(_PUNCTUATION_VIEW, is_short)
    for reading, templates in enumerate(views[:_PUNCTUATION_VIEW]):
        is_covered = np.zeros(len(templates.kinds), bool)
        for width in widths:
            starts, item_indices = templates.windows(width)
            spans = starts[:, None] + np.arange(width)
            matches_width = np.minimum(item_words[item_indices], window_words) == width
            num_fixed = np.count_nonzero(templates.kinds[spans] == FIXED, 1)
            # A template that is mostly slots would match any table of numbers or list of names.
            is_selective = matches_width & (3 * num_fixed > width)
            is_covered[spans[is_selective]] = True
            yield reading, templates.symbols, width, starts[is_selective]
            if reading == _WORD_VIEW:
                yield reading, templates.values, width, starts[
                    matches_width & (num_fixed < width)
                ]
        is_long_enough = np.diff(templates.offsets) >= widths.start
        yield from iter_whole_item_windows(
            reading,
            is_long_enough
            & templates.having(~is_covered)
            & templates.having(templates.kinds == FIXED),
        )


def _extract_document_windows(
    shapes: Sequence[tuple[int, int]], bitmap: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for chunk in split_batches(batches):
        views = canonicalise(chunk["text"])
        if any(reading == _PUNCTUATION_VIEW for reading, _ in shapes):
            views = (*views, templates_with_punctuation(chunk["text"]))
        for reading, width in shapes:
            templates = views[reading]
            template_keys = _keys(templates.symbols, width, reading)
            hits = [(template_keys, probe_key_bitmap(bitmap, template_keys))]
            if reading == _WORD_VIEW:
                verbatim_keys = _keys(templates.values, width, reading)
                starts = probe_key_bitmap(bitmap, verbatim_keys)
                hits.append(
                    (
                        verbatim_keys,
                        starts[verbatim_keys[starts] != template_keys[starts]],
                    )
                )
            for keys, starts in hits:
                doc_indices = np.searchsorted(templates.offsets, starts, "right") - 1
                in_bounds = starts + width <= templates.offsets[doc_indices + 1]
                starts = starts[in_bounds]
                doc_indices = doc_indices[in_bounds]
                yield {
                    "key": keys[starts],
                    "doc_id": numbers(chunk["doc_id"])[doc_indices],
                    "position": starts - templates.offsets[doc_indices],
                    "first_word": templates.places[starts],
                    "found": _gather_windows(
                        templates.values.view(np.int64), starts, width
                    ),
                }
