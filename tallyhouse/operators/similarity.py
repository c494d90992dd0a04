"""Find pairs of strings at edit distance 1 without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, xxhash64

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import materialize

# Split into thirds: many names share a half (the first or last name), but few share two thirds.
_NUM_PARTS = 3

# Chunk size in characters. The text around a chunk is hashed once for all its wildcard positions.
_STRETCH = 256


def one_edit_apart(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return all pairs that differ by one inserted, deleted or substituted code point.

    Each side has one column of distinct strings. Two strings are one edit apart exactly when
    inserting or substituting a single-character wildcard in each gives the same pattern.
    Joining on those patterns yields only matches, so the cost scales with the output size.

    A string has two wildcard patterns per character. They are generated only for a third whose
    surrounding text matches a string on the other side, since the edit cannot be anywhere else.
    """
    [left_column], [right_column] = left_df.columns, right_df.columns
    left_parts_df = _split_into_parts(left_df, slack=1)
    right_parts_df = materialize(
        _semi_join_on_context_hash(
            _split_into_parts(right_df, slack=0), left_parts_df
        ).drop("_part")
    )
    left_parts_df = (
        _semi_join_on_context_hash(left_parts_df, right_parts_df)
        .groupBy(left_column, "_part")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"))
    )
    matches_df = (
        _hash_wildcard_patterns(left_parts_df, left_column, "left_id")
        .join(
            _hash_wildcard_patterns(right_parts_df, right_column, "right_id")
            .drop("hole")
            .hint("merge"),
            "pattern",
        )
        .groupBy("left_id", "right_id")
        .agg(F.min("hole").alias("_hole"))
    )
    candidates_df = right_parts_df.select(right_column).distinct()
    matches_df = lookup(
        matches_df, left_df.withColumn("left_id", xxhash64(left_column)), "left_id"
    )
    matches_df = lookup(
        matches_df,
        candidates_df.withColumn("right_id", xxhash64(right_column)),
        "right_id",
    )
    # The joins used only hashes, so verify each pair on its strings to rule out collisions.
    verified_df = matches_df.where(
        _differ_only_at(col("_hole"), col(left_column), col(right_column))
    )
    return verified_df.select(left_column, right_column)


def _differ_only_at(position: Column, left: Column, right: Column) -> Column:
    """Verify a single edit in linear time; ``levenshtein`` is quadratic even with a threshold."""
    suffix_length = greatest(length(left), length(right)) - position - 1
    return (
        (left != right)
        & (F.abs(length(left) - length(right)) <= 1)
        & (F.left(left, position) == F.left(right, position))
        & (F.right(left, suffix_length) == F.right(right, suffix_length))
    )


def _split_into_parts(df: DataFrame, slack: int) -> DataFrame:
    """Split each string into parts with ``_start``, ``_end`` and a context hash (``_outside``).

    Each string is also split to align with strings up to ``slack`` characters shorter or longer.
    """
    [column] = df.columns
    lengths_sql = (
        f"sequence(greatest(length({column}) - {slack}, 0), length({column}) + {slack})"
    )
    context_hash_sql = (
        f"xxhash64(_size, left({column}, _start), substr({column}, _end + 1))"
    )
    return (
        df.selectExpr("*", f"explode({lengths_sql}) AS _size")
        .selectExpr("*", f"explode(sequence(0, {_NUM_PARTS - 1})) AS _part")
        .selectExpr(
            "*",
            f"int(_size * _part DIV {_NUM_PARTS}) AS _start",
            f"int(_size * (_part + 1) DIV {_NUM_PARTS}) + length({column}) - _size AS _end",
        )
        .where("_start <= _end")
        .selectExpr(
            column, "_part", "_start", "_end", f"{context_hash_sql} AS _outside"
        )
    )


def _semi_join_on_context_hash(
    parts_df: DataFrame, other_parts_df: DataFrame
) -> DataFrame:
    """Keep the parts whose context hash also occurs on the other side.

    A semi-join produces no pairs, so it stays linear however many strings are similar. Sort-merge
    is forced, as Spark would size exploded rows by their source files and broadcast them.
    """
    context_hashes_df = other_parts_df.select("_outside").distinct().hint("merge")
    return lookup(parts_df, context_hashes_df, "_outside", "left_semi")


def _hash_wildcard_patterns(
    parts_df: DataFrame, text_column: str, id_column: str
) -> DataFrame:
    """Hash each string's single-wildcard patterns for positions from ``_start`` to ``_end``."""
    chunk_offsets_sql = f"sequence(_start - _start % {_STRETCH}, _end, {_STRETCH})"
    first_index_sql = "2 * greatest(_start - skipped, 0)"
    last_index_sql = f"least(2 * (_end - skipped), {2 * _STRETCH - 1})"
    suffix_hashes = [
        f"xxhash64(substr({text_column}, skipped + {_STRETCH + offset}))"
        for offset in (1, 2)
    ]
    return (
        parts_df.selectExpr("*", f"explode({chunk_offsets_sql}) AS skipped")
        .selectExpr(
            f"xxhash64({text_column}) AS {id_column}",
            "_start",
            "_end",
            "skipped",
            f"xxhash64(left({text_column}, skipped)) AS head",
            f"substr({text_column}, skipped + 1, {_STRETCH + 1}) AS middle",
            f"array({', '.join(suffix_hashes)}) AS tails",
        )
        # Even indices insert a wildcard between two characters; odd indices replace a character.
        .selectExpr("*", f"explode(sequence({first_index_sql}, {last_index_sql}))")
        .selectExpr("*", "col DIV 2 AS place", "col % 2 AS gap")
        .selectExpr(
            id_column,
            "int(skipped + place) AS hole",
            "xxhash64(head, place, left(middle, place),"
            f" substr(middle, place + gap + 1, {_STRETCH} - place), tails[gap]) AS pattern",
        )
    )
