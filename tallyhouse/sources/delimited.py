"""Lossless CSV reading and writing.

Strings use the backslash escaping that database bulk loaders expect: ``\\N`` is null, and line
breaks become ``\\n`` and ``\\r``. Each record is therefore a single line, which keeps large files
splittable, and no string value can be mistaken for null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split, when

from tallyhouse.sources.folders import rebalance_by

_BACKSLASH = "\\"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on escaped backslashes first so they cannot start another escape sequence.
    unescaped = array_join(
        F.transform(split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: transform(col(name)) for name in string_cols})


def write_delimited(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as CSV files with headers. ``path`` must not already exist."""
    escaped_df = _map_string_columns(rebalance_by(df, partition_by), _escape)
    escaped_df.write.save(path, format="csv", partitionBy=partition_by, **_CSV_OPTIONS)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files recursively, failing if a header or record does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, recursiveFileLookup=True
    )
    return _map_string_columns(reader.csv(path), _unescape)
