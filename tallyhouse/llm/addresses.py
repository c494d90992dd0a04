"""URL parsing and canonicalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that track the visitor and do not identify the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_\w+|ref|gclid|fbclid|msclkid|sessionid|phpsessid)(=|\z)"
)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return _part(url, 2)


def extract_site(url: Column) -> Column:
    """Extract the host without user info, port, trailing dots or a leading ``www.``."""
    return regexp_replace(_normalise_authority(url), r":\d+\z", "")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, index file
    and trailing slash. Resolves dot segments and repeated slashes, and sorts the query parameters.
    """
    resolved_path = aggregate(
        F.filter(split(extract_path(url), "/"), lambda segment: ~segment.isin("", ".")),
        lit(""),
        lambda acc, segment: when(
            segment == "..", regexp_replace(acc, r"/[^/]*\z", "")
        ).otherwise(concat(acc, lit("/"), segment)),
    )
    path = regexp_replace(resolved_path, r"/index\.(html?|php)\z", "")
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        extract_host(url) != "",
        concat_ws("?", concat(_normalise_authority(url), path), query),
    )


def _normalise_authority(url: Column) -> Column:
    return regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|(?<!\.)\.*+(:80|:443|:)?\z", ""
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
