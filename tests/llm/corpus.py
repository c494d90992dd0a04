"""Small test corpora. All texts, addresses and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.sources.tables import literal_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ch ei ü ß ver ge lich zu ä".split(),
    "fr": "eau é ou ment que è oi aux ç tre elle ier".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row block bits word_0 count place score keep label features host path fingerprint node
    component_id document repeats n_removed runs start length piece offset sequence_id ids
    held_out stage contaminated item_id toxic quality vector rank entry verdict _lane
""".split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    text = []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        word = word.capitalize() if not text or text[-1].endswith(".") else word
        text.append(word + "." * (rng.random() < 0.1))
    return " ".join(text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, SCHEMAS[name]).repartition(3)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "site", len(text or "")) for doc_id, text in texts.items()
    ]
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


# One text per edge case. Documents 5 and 6 are duplicates, and 8 exceeds a task's chunk size.
EDGE_CASE_TEXTS = {
    -3: "Ünï\u00a0code\u2003only\x1cASCII\vspaces\fsplit 😀 <|endoftext|>",
    1: None,
    2: "",
    3: " \t\r\n",
    4: "one",
    5: prose(5),
    6: prose(5),
    7: "x" * 30_000,
    8: prose(8, 340_000),
    2**40: prose(9),
}


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents table from ``EDGE_CASE_TEXTS``.

    Includes nulls in every schema column, duplicate rows and ids, and conflicting column names.
    """
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    extra_rows = [
        rows[5],
        rows[1],
        (4, "lesser", None, None, None),
        (None, "no id", "en", "s", 5),
    ]
    return with_conflicting_columns(table(spark, "documents", rows + extra_rows))


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = result.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
