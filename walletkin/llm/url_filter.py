"""Allow and block rules for URLs that a page cannot escape by going under another address.

Redirects and canonical links join addresses into groups of aliases, by connected components. A rule
that blocks one address blocks its whole group, except for the addresses that a rule explicitly
allows. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from walletkin.llm.frames import assign_component_ids
from walletkin.llm.urls import (
    strip_scheme_and_fragment,
    extract_aliases,
    extract_host,
    lower_ascii,
    extract_path,
    with_absolute_targets,
)
from walletkin.workspace import materialize, materialize_measured

RULE_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_through``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains, if the URL's path starts with
    the rule's. The longest fitting rule decides, and ``allow`` wins a tie. A page that no rule fits
    is allowed unless a rule blocks one of its aliases, crawled or not, which ``blocked_through`` then
    names. Aliases come from the pages' ``html`` and from the crawler's ``redirects``, rows of ``url``
    and ``target``. Scheme, fragment and the slash after a bare host do not tell them apart.

    A URL that is null or lacks ``://`` has an empty host and path and no alias, and is allowed. HTML
    is read whole, and declares nothing if null. A rule without a host is ignored, and a null path is
    empty. Every row gets its result, even if it is repeated or has no id, and no rows give no rows.
    """
    rules = _RuleTable(rules)
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    aliases = _resolve_alias_groups(with_absolute_targets(links), rules)

    parts = pages.select("page_id", *_parts(col("url")))
    blocked_through = when(col("rule").isNull(), col("blocked_alias"))
    inherited = when(col("blocked_alias").isNull(), "allow").otherwise("block")
    return (
        rules.applied_to(parts)
        .join(aliases, "node", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", inherited).alias("verdict"),
            col("component_id").alias("alias_group"),
            blocked_through.alias("blocked_through"),
        )
    )


def _parts(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _url_node_id(strip_scheme_and_fragment(url)).alias("node"),
    ]


def _url_node_id(address: Column | str) -> Column:
    return regexp_replace(address, r"^://([^/?]*)/?", "$1/")


def _resolve_alias_groups(links: DataFrame, rules: "_RuleTable") -> DataFrame:
    """Each linked ``node`` with its ``component_id`` and the first ``blocked_alias`` in that component, if any."""
    ends = materialize(
        links.select(
            *[
                strip_scheme_and_fragment(col(end)).alias(end)
                for end in ("url", "target")
            ]
        )
    )
    ends = ends.filter(_url_node_id("url") != _url_node_id("target"))
    components = assign_component_ids(
        ends.select(_url_node_id("url"), _url_node_id("target")).distinct()
    )

    addresses = ends.select(explode(array("url", "target")).alias("address")).distinct()
    judged = rules.applied_to(addresses.select(*_parts(col("address"))))
    blocked = judged.filter("verdict = 'block'").join(components, "node")
    blocked = materialize(
        blocked.groupBy("component_id").agg(F.min("node").alias("blocked_alias"))
    )
    return materialize(components.join(blocked, "component_id", "left"))


class _RuleTable:
    """Rules in any number. A URL looks up its own host suffixes and path prefixes, and meets no other rule."""

    def __init__(self, rules: DataFrame):
        rules = rules.filter("host <> ''").select(
            "verdict",
            lower_ascii(col("host")).alias("suffix"),
            coalesce("path", lit("")).alias("prefix"),
        )
        self._rules, measured = materialize_measured(
            rules.distinct(),
            depth="max(size(split(suffix, '[.]')))",
            unknown="count_if(verdict IS NULL OR verdict NOT IN ('allow', 'block'))",
        )
        if measured["unknown"]:
            raise ValueError("the verdict of a rule must be 'allow' or 'block'")
        self._depth = measured["depth"] or 1
        self._prefix_lengths = materialize(
            self._rules.select("suffix", length("prefix").alias("length")).distinct()
        )

    def applied_to(self, urls: DataFrame) -> DataFrame:
        """Add to rows with a ``host`` and a ``path`` the deciding ``rule`` and its ``verdict``, or nulls."""
        suffixes = array(
            *[
                substring_index("host", ".", -labels)
                for labels in range(1, self._depth + 1)
            ]
        )
        fitting = (
            urls.select(
                "host", "path", explode(array_distinct(suffixes)).alias("suffix")
            )
            .join(self._prefix_lengths, "suffix")
            .withColumn("prefix", left(col("path"), col("length")))
            .join(self._rules, ["suffix", "prefix"])
            .withColumn("rule", concat("suffix", "prefix"))
        )
        best = F.min(struct(-length("rule"), "verdict", "rule")).alias("best")
        deciding = (
            fitting.groupBy("host", "path")
            .agg(best)
            .select("host", "path", "best.rule", "best.verdict")
        )
        return urls.join(materialize(deciding), ["host", "path"], "left")
