"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the lookup expressions that a rule could match. These are equi-joined to
the rules on the first four bytes of their SHA-256 digests, so the cost does not grow with the
number of rules. Matches are then verified against the full digest, and the longest rule wins.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.llm.corpus import create_literal_table, deduplicate_by_id
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint_with_metrics

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a table for `apply_url_rules` from a small mapping like ``{"example.org/ads/": "block"}``."""
    return create_literal_table(spark, verdicts.items(), "rule string, verdict string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Judge each page's ``url`` by a table of ``rule`` and ``verdict`` (allow or block).

    A rule is a host followed by a path prefix, such as ``example.org/en/``. It fits that host
    and its subdomains. A URL's host runs from the first ``://`` to ``/``, ``?`` or ``#``, with
    A to Z in lower case, and its path from there to ``?`` or ``#``. Of the rules that fit, the
    longest wins; at equal length a block beats an allow, and then the later in sort order wins.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. If no rule fits, the rule
    is null and the verdict `default`. A null URL, or one without ``://``, has an empty host and
    path. Rules that are null or lack a host are ignored, as are other columns. Null and repeated
    page ids are settled by `one_row_per_id`. However long a URL is, it is expanded only to the
    shapes that the rules have. No pages give no rows.
    """
    rules, host_depths, path_lengths = _hash_rules(rules, prefix_bytes)
    url = F.coalesce("url", F.lit(""))
    url_parts = F.struct(
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    pages = deduplicate_by_id(pages.select("page_id", "url"), "page_id")
    parsed = pages.select("page_id", evaluate_once(url_parts).alias("parts")).select(
        "page_id", "parts.*"
    )
    digests = F.transform(_url_lookup_expressions(host_depths, path_lengths), _digest)
    probes = parsed.withColumn("digest", F.explode_outer(digests))
    probes = probes.withColumn("prefix", F.substring("digest", 1, prefix_bytes))

    precedence = F.struct(F.length("rule"), "verdict", "rule")
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    joined = lookup_join(probes, rules, ["prefix"], "left")
    best_matches = joined.groupBy(*parsed.columns).agg(
        F.max(verified_match).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return best_matches.select(*parsed.columns, "winner.rule", verdict.alias("verdict"))


def _hash_rules(
    rules: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, list[int], list[int]]:
    """Return the rules with their digests, plus their distinct host depths and path lengths."""
    host = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    digest = _digest(F.concat(host, path))
    hashed = rules.filter(host != "").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        digest.alias("rule_digest"),
        F.substring(digest, 1, prefix_bytes).alias("prefix"),
    )
    hashed, metrics = checkpoint_with_metrics(
        hashed.distinct(),
        depths=F.collect_set(F.size(F.split(host, r"\."))),
        lengths=F.collect_set(F.length(path)),
        unknown=F.count_if(
            F.col("verdict").isNull() | ~F.col("verdict").isin(*VERDICTS)
        ),
    )
    if metrics["unknown"]:
        raise ValueError(
            f"{metrics['unknown']} rules have a verdict other than allow or block"
        )
    return hashed, sorted(metrics["depths"]), sorted(metrics["lengths"])


def _url_lookup_expressions(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Combine each ``host`` suffix of the given depths with each ``path`` prefix of the given lengths."""
    suffixes = F.transform(
        F.lit(host_depths).cast("array<int>"),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    valid_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return F.transform(
            valid_lengths, lambda length: F.concat(suffix, F.left("path", length))
        )

    return F.flatten(F.transform(F.array_distinct(suffixes), append_path_prefixes))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
