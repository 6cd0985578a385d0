"""URL filtering based on rules and on trust and distrust propagated over the host link graph.

Trust is personalized PageRank from trusted hosts along links (TrustRank). Distrust is the same from
blocked hosts along reversed links (Anti-TrustRank), since a host is responsible for its outbound
links but not for its inbound links.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from windrow.llm.runtime import stage
from windrow.operators.skew import detect_hot_keys
from windrow.operators.union import union_by_name

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, spam or tracking sites.
BLOCKED_HOST_WORDS = tuple(
    "ads adult bets betting casino escort phishing pills poker porn spam viagra warez xxx".split()
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Propagation:
    """Seed hosts, propagation settings and the blocking threshold for host scoring.

    A host is also a seed if the rules allow, or block, more than half of its pages.

    Attributes:
        trusted_hosts: Trusted seeds by exact name. These override all blocked seed criteria.
        blocked_hosts: Blocked seeds by exact name.
        blocked_words: A host whose name contains one of these as a whole word is a blocked seed.
        damping: Fraction of its score that a host propagates to its neighbors.
        steps: Maximum walk length. Longer walks would add ``damping ** steps`` of a score.
        min_distrust: A non-seed host is blocked if its distrust reaches this threshold and exceeds
            its trust. Each seed starts at 1, so scores don't shrink as the graph grows.
    """

    trusted_hosts: tuple[str, ...] = ()
    blocked_hosts: tuple[str, ...] = ()
    blocked_words: tuple[str, ...] = BLOCKED_HOST_WORDS
    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.05


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small collection of rules to the DataFrame that :func:`judge_urls` expects."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def judge_urls(
    pages: DataFrame, rules: DataFrame, propagation: Propagation = Propagation()
) -> DataFrame:
    """Classify each row of (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict``, and the host's
    ``trust`` and ``distrust``. The longest matching rule wins; ties go to the longer host, then to
    the blocking rule. If no rule matches, the host's scores determine the verdict.

    ``rules`` has the columns of :class:`UrlRule` and may be of any size. A URL that is null or has
    no ``://`` gets an empty host and path, and is allowed. Null ``html`` has no links. IDs do not
    affect the verdict, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    linked_hosts = transform(
        regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)), _ascii_lower
    )
    parsed_pages = stage(
        pages.select(
            "page_id",
            host.alias("host"),
            regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            array_distinct(linked_hosts).alias("links"),
        ),
        "urls",
    )
    hot_keys = detect_hot_keys(parsed_pages, ["host"])
    salt_columns = ["page_id", "path"]

    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    pages_with_rules = hot_keys.join(
        parsed_pages,
        _collect_rules_by_host(parsed_pages, rules),
        ["host"],
        "left",
        spread_by=salt_columns,
    )
    best_match = array_max(matching_rules).alias("fit")
    pages_with_rules = stage(
        pages_with_rules.select("page_id", "host", "path", best_match), "ruled"
    )

    links = parsed_pages.filter(col("host") != "").select(
        "host", explode("links").alias("target")
    )
    host_scores = score_hosts(
        links, _find_seed_hosts(pages_with_rules, links, propagation), propagation
    )
    return hot_keys.join(
        pages_with_rules, host_scores, ["host"], "left", spread_by=salt_columns
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", "verdict", lit(ALLOW)).alias("verdict"),
        coalesce("trust", lit(0.0)).alias("trust"),
        coalesce("distrust", lit(0.0)).alias("distrust"),
    )


def score_hosts(
    links: DataFrame, seeds: DataFrame, propagation: Propagation = Propagation()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reached from a seed.

    Args:
        links: Edges from ``host`` to ``target``. Duplicate edges and self-loops are ignored.
        seeds: One row per seed ``host`` with its ``verdict``, which scores never override.
    """
    edges = (
        links.select("host", "target").filter(col("host") != col("target")).distinct()
    )
    forward = edges.select(
        lit(ALLOW).alias("verdict"), "host", col("target").alias("next")
    )
    backward = edges.select(lit(BLOCK), "target", "host")
    join_keys = ["verdict", "host"]
    transitions = stage(forward.union(backward), "arcs")
    hot_keys = detect_hot_keys(transitions, join_keys)
    degrees = stage(transitions.groupBy(*join_keys).count(), "degrees")

    # Step i holds only the mass contributed by walks of exactly length i.
    steps = [stage(seeds.select(*join_keys, lit(1.0).alias("mass")), "seeds")]
    while len(steps) <= propagation.steps and not steps[-1].isEmpty():
        mass_per_edge = propagation.damping * col("mass") / col("count")
        outgoing = (
            steps[-1]
            .join(degrees, join_keys)
            .select(*join_keys, mass_per_edge.alias("mass"))
        )
        contributions = hot_keys.join(
            transitions, outgoing, join_keys, spread_by=["next"]
        )
        incoming = (
            contributions.groupBy("verdict", "next")
            .agg(F.sum("mass"))
            .toDF(*join_keys, "mass")
        )
        steps.append(stage(incoming, "walks"))

    def sum_mass(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("mass")).otherwise(0.0))

    walks = union_by_name(steps)
    scores = walks.groupBy("host").agg(
        sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    )
    distrust = col("distrust")
    is_blocked = (distrust >= propagation.min_distrust) & (distrust > col("trust"))
    verdict = coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    return scores.join(steps[0].drop("mass"), "host", "left").withColumn(
        "verdict", verdict
    )


def _collect_rules_by_host(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs that sort by precedence."""
    max_labels = rules.agg(F.max(array_size(split("host", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    host_domains = (
        parsed_pages.select("host")
        .distinct()
        .select("host", explode(domains).alias("domain"))
    )
    domain = _ascii_lower(col("host"))
    rule_name = concat(domain, "path")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    )
    sortable_rule = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        verdict.alias("verdict"),
        rule_name.alias("rule"),
        "path",
    )
    matched = host_domains.join(
        rules.select(domain.alias("domain"), sortable_rule.alias("rule")), "domain"
    )
    return matched.groupBy("host").agg(collect_set("rule").alias("rules"))


def _find_seed_hosts(
    pages_with_rules: DataFrame, links: DataFrame, propagation: Propagation
) -> DataFrame:
    """Find the seed hosts, including those that appear only as link targets."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("fit.verdict") == verdict) > count("path")

    linked_hosts = links.select(col("target").alias("host"))
    host_rows = pages_with_rules.unionByName(linked_hosts, allowMissingColumns=True)
    host = col("host")
    word_pattern = "|".join(map(re.escape, propagation.blocked_words)) or "(?!)"
    is_blocklisted = host.isin(*propagation.blocked_hosts) | host.rlike(
        f"(?<![a-z])(?:{word_pattern})(?![a-z])"
    )
    verdict = (
        when(host.isin(*propagation.trusted_hosts), ALLOW)
        .when(is_blocklisted | has_majority(BLOCK), BLOCK)
        .when(has_majority(ALLOW), ALLOW)
    )
    return (
        host_rows.groupBy("host")
        .agg(verdict.alias("verdict"))
        .filter(isnotnull("verdict"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
