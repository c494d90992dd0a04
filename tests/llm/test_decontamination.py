"""All benchmark questions in this module are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jobs import benchmark_contamination
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edge_case_documents,
    prose,
    table,
)
from tests.support import assert_rows, values

QUESTION_TEMPLATE = (
    "{} walks {} to the market and buys {} apples for {}. "
    "Afterwards {} gives {} of them to {}. How many apples does {} have left?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mara", "3 km", 12, "$4.50", "Mara", 5, "Tobin", "Mara"
)
SHORT_ITEM = "Which planet has the longest day?"
TRIP_TEMPLATE = "The ferry needs {} to cross and the barge {} in all."
OTHER_ITEMS = {
    5: "What is 12 + 7 - 3 * 4?",
    6: "Sort descending: 4, 19, 7, 23, 8, 15, 42, 16, 11",
    7: "Capital of Peru?\n",
    8: TRIP_TEMPLATE.format("1 hour", "3 hours"),
}

CASES = {
    "copy": (BENCHMARK_ITEM, 1, False),
    "shouted": (BENCHMARK_ITEM.upper().replace(" ", "!! \n"), 1, False),
    "lower case": (BENCHMARK_ITEM.lower(), 1, False),
    "first half": (BENCHMARK_ITEM[:75], 1, False),
    "short": (SHORT_ITEM.lower(), 2, False),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Ilse", "1,200 yards", "nine", "€7", "Ilse", 2, "Omar", "Ilse"
        ),
        1,
        True,
    ),
    "values of several words": (
        QUESTION_TEMPLATE.format(
            "Ana Sol",
            "two hundred m",
            "forty-two",
            "$3 million",
            "Ana Sol",
            "twenty one",
            "Jean-Luc Roy",
            "Ana Sol",
        ),
        1,
        True,
    ),
    "title case": (BENCHMARK_ITEM.title(), 1, False),
    "names mixed up around a long quote": (
        QUESTION_TEMPLATE.format("Ilse", "3 km", 12, "$4.50", "Omar", 5, "Ilse", "Pia"),
        1,
        False,
    ),
    # The misspelling is intentional.
    "one name misspelt": (BENCHMARK_ITEM.replace("does Mara", "does Marra"), 1, False),
    "plural for singular": (TRIP_TEMPLATE.format("2 hours", "5 hours"), 8, True),
    "units mixed up": (TRIP_TEMPLATE.format("2 days", "5 weeks"), None, None),
    "names mixed up": (
        QUESTION_TEMPLATE.format("Ilse", "3 km", 14, "$4.50", "Omar", 5, "Ilse", "Pia"),
        None,
        None,
    ),
    "numbers made equal": (
        QUESTION_TEMPLATE.format("Mara", "7 km", 7, "$7", "Mara", 7, "Tobin", "Mara"),
        None,
        None,
    ),
    "a phrase only": ("walks 3 km to the market and buys 12 pears", None, None),
    "shuffled": (" ".join(sorted(BENCHMARK_ITEM.split())), None, None),
    "other numbers": (" ".join(map(str, range(50, 90))), None, None),
    "new operands": ("What is 20+5 − 6 × 9?", 5, True),
    "other operators": ("What is 12 * 7 + 3 - 4?", None, None),
    "mostly slots": ("Sort descending: 1, 2, 3, 4, 5, 6, 7, 8, 9", 6, True),
    "too few slots": ("Sort descending: 1, 2, 3, 4, 5, 6, 7", None, None),
    "three words": ("capital of\nPeru?", None, None),
    "three words in a statement": ("Lima is the capital of Peru.", None, None),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (2, SHORT_ITEM),
        (3, " ".join(map(str, range(20)))),
        (4, BENCHMARK_ITEM),
    ]
    items += OTHER_ITEMS.items()
    texts = {
        n: f"{prose(n)}\n{CASES[name][0]}\n{prose(n + 99)}"
        for n, name in enumerate(CASES)
    }
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts), table(spark, "benchmark", items))
    )
    return {name: rows_by_id[n] for n, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_classifies_question_variants(verdicts, case):
    row, (_, item_id, reparameterised) = verdicts[case], CASES[case]
    assert (row.item_id, row.reparameterised) == (item_id, reparameterised)
    assert row.contaminated == (item_id is not None)


def test_locates_exact_copy_and_breaks_ties_by_lowest_item_id(verdicts):
    row = verdicts["copy"]
    assert (row.n_items, row.item_id, row.coverage, row.first_word) == (2, 1, 1.0, 120)


def test_counts_only_verbatim_span_when_substitutions_are_inconsistent(verdicts):
    row = verdicts["names mixed up around a long quote"]
    assert (row.matched_words, row.first_word) == (14, 121)


def test_sample_results_match_brute_force_substring_search(
    spark, sample_folder, spread_out
):
    items = values(read_table(spark, sample_folder, "benchmark"), "text")
    docs = read_table(spark, sample_folder, "documents").collect()
    expected = sorted(
        row.doc_id for row in docs if any(item in row.text for item in items)
    )
    contaminated_df = benchmark_contamination(spark, sample_folder).where(
        "contaminated"
    )
    assert values(contaminated_df, "doc_id") == expected != []


def test_detects_item_with_multiword_names_replaced_by_single_words(spark):
    item = QUESTION_TEMPLATE.format(
        "Ana Sol", "3 km", "forty-two", "$9", "Ana Sol", 5, "Jo Roy", "Ana Sol"
    )
    docs = documents(spark, {1: BENCHMARK_ITEM})
    benchmark = table(spark, "benchmark", [(1, item)])
    [row] = find_contamination(docs, benchmark).collect()
    assert row.contaminated and row.reparameterised and row.first_word == 0


def test_boilerplate_generates_no_candidates_but_counts_towards_match(
    spark, monkeypatch
):
    prefix = "which of the following is the most likely reason for"
    items = [(n, f"{prefix} topic{'x' * n} {prose(n, 20)}") for n in range(60)]
    texts = {n: f"{prose(n + 100)} {prefix} none" for n in range(60)}
    texts[99] = " ".join(items[7][1].split()[:13])
    docs = documents(spark, texts)
    benchmark = table(spark, "benchmark", items)

    windows_df = decontamination._build_benchmark_windows(benchmark, 8)
    marked_df = decontamination._mark_shared_windows(windows_df, 13, 0.6)
    assert set(
        values(decontamination._find_aligned_passages(docs, marked_df), "doc_id")
    ) == {99}

    result = find_contamination(docs, benchmark)
    assert_rows(
        result.where("contaminated").select("item_id", "matched_words"), [(7, 13)]
    )
    unmarked_df = marked_df.withColumn("stock", lit(False))
    monkeypatch.setattr(decontamination, "_mark_shared_windows", lambda *_: unmarked_df)
    assert_rows(result, find_contamination(docs, benchmark))


def test_very_short_item_counts_as_mention_but_not_contamination(spark, verdicts):
    assert [name for name, row in verdicts.items() if row.n_mentions] == ["three words"]
    docs = documents(spark, {1: "The cat sat.", 2: "the", 3: "A cat."})
    result = find_contamination(docs, table(spark, "benchmark", [(1, "the")]))
    assert_rows(
        result.select("contaminated", "n_mentions"),
        [(False, 1), (False, 1), (False, 0)],
    )


def test_shared_instruction_is_joined_once_and_not_flagged(spark):
    instruction = (
        "read the question below with care and then give only the final answer as text"
    )
    items = [
        (n, f"{instruction} topic{'x' * n} {prose(n, 8).lower()}") for n in range(100)
    ]
    texts = {n: f"{prose(n + 100)} {instruction} none" for n in range(100)}
    docs = documents(spark, texts | {999: items[7][1]})
    benchmark = table(spark, "benchmark", items)

    windows_df = decontamination._build_benchmark_windows(benchmark, 8)
    marked_df = decontamination._mark_shared_windows(windows_df, 13, 0.6)
    # Each of the two tokenizations yields one passage per document, plus one for the actual question.
    assert decontamination._find_aligned_passages(docs, marked_df).count() == 2 * (
        101 + 1
    )
    result = find_contamination(docs, benchmark).select(
        "contaminated", "item_id", "n_mentions"
    )
    assert_rows(result, [(False, None, 1)] * 100 + [(True, 7, 1)])


def test_template_results_match_brute_force_comparison(spark):
    rng = random.Random(0)
    names = ["Ana", "Bo", "Cy", "Di", "Ed"]
    templates = [
        "{} gave {} to {} who kept {} for {}",
        "{} owes {} and {} lends {} to {}",
    ]

    def generate_question(people):
        slots = [
            rng.choice(people if position % 2 == 0 else "123") for position in range(5)
        ]
        return rng.choice(templates), slots

    def count_conflicts(expected, actual):
        return len(set(zip(expected, actual))) - min(
            len(set(expected)), len(set(actual))
        )

    def matches_item(text, item):
        (template, actual), (item_template, expected) = text, item
        conflicts = [
            count_conflicts(expected[kind::2], actual[kind::2]) for kind in (0, 1)
        ]
        return template == item_template and conflicts[0] == 0 and conflicts[1] <= 1

    items = [generate_question(names[:2]) for _ in range(40)]
    texts = [generate_question(names) for _ in range(150)]
    rendered = [
        [template.format(*slots) for template, slots in questions]
        for questions in (texts, items)
    ]
    docs = documents(spark, dict(enumerate(rendered[0])))
    result = find_contamination(docs, table(spark, "benchmark", enumerate(rendered[1])))
    expected = [
        n
        for n, text in enumerate(texts)
        if any(matches_item(text, item) for item in items)
    ]
    assert values(result.where("contaminated"), "doc_id") == expected
    assert 30 < len(expected) < 120


def test_edge_case_rows(spark):
    items = [
        (1, EDGE_CASE_TEXTS[8][-200:]),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, EDGE_CASE_TEXTS[5]),
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            edge_case_documents(spark), table(spark, "benchmark", items * 2)
        )
    )
    expected = {n: (n == 8, n == 4) for n in EDGE_CASE_TEXTS}
    assert {
        n: (row.contaminated, row.n_mentions) for n, row in rows_by_id.items()
    } == expected


def test_empty_tables(spark):
    benchmark = table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    assert find_contamination(documents(spark, {}), benchmark).collect() == []
    result = find_contamination(
        documents(spark, {1: BENCHMARK_ITEM}), table(spark, "benchmark", [])
    )
    assert values(result, "contaminated") == [False]
