"""Column expressions for parsing URLs and extracting canonical links and meta refresh redirects."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Match comments and scripts too, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?i)^\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if ``://`` is missing."""
    return lower_ascii(_extract_or_empty(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def strip_scheme_and_fragment(url: Column) -> Column:
    """Strip the scheme and fragment, keeping the leading ``://``. Return null if the URL has no host."""
    normalized_url = concat(
        lit("://"), extract_host(url), _extract_or_empty(url, r"://[^/?#]*([^#]*)")
    )
    return when(_extract_or_empty(url, r"://([^/?#]?)") != "", normalized_url)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link and meta refresh redirect in the ``html`` of ``pages``."""
    tags = pages.select(
        "url", explode(regexp_extract_all("html", lit(_HEAD_TAGS), 1)).alias("tag")
    )
    tag_name = lower(substring("tag", 1, 4))
    is_canonical = (tag_name == "link") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = (tag_name == "meta") & (
        lower(trim(_extract_attribute("http-equiv"))) == "refresh"
    )
    target = when(is_canonical, _extract_attribute("href")).when(
        is_refresh, _extract_or_empty(_extract_attribute("content"), _REFRESH_TARGET)
    )
    links = tags.select("url", replace(target, lit("&amp;"), lit("&")).alias("target"))
    return links.filter("target <> ''")


def with_absolute_targets(links: DataFrame) -> DataFrame:
    """Resolve each ``target`` against its base ``url``. Results without a host, such as ``mailto:``, become empty."""
    url, target = col("url"), col("target")
    origin = _extract_or_empty(url, r"(?s)^(.*?://[^/?#]*)")
    base_dir = coalesce(
        nullif(_extract_or_empty(extract_path(url), r"(?s)^(.*/)"), lit("")), lit("/")
    )
    base_prefix = (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:"), lit(""))
        .when(target.startswith("//"), _extract_or_empty(url, r"^([^:]*:)"))
        .when(target.startswith("/"), origin)
        .when(target.startswith("?"), concat(origin, extract_path(url)))
        .when(target.startswith("#") | (target == ""), substring_index(url, "#", 1))
        .otherwise(concat(origin, base_dir))
    )
    trimmed_links = links.select("url", btrim(target, lit(" \t\r\n")).alias("target"))
    absolute_links = trimmed_links.select(
        "url", concat(base_prefix, target).alias("target")
    )
    target_origin, path, query_and_fragment = (
        regexp_extract(target, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    return absolute_links.select(
        "url",
        concat(target_origin, _remove_dot_segments(path), query_and_fragment).alias(
            "target"
        ),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(path)


def _extract_attribute(name: str) -> Column:
    value = _extract_or_empty(
        col("tag"), rf"""(?i)\s{name}\s*+=\s*+("[^"]*|'[^']*|\S*)"""
    )
    return regexp_replace(value, "^[\"']", "")


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
