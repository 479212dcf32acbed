"""Detect and mask credentials in text.

Each rule is evaluated only on the candidate documents returned by the trigram index. Rules with no
required trigrams, such as a run of hexadecimal digits, are evaluated on every document.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.llm.corpus import join_sparse, deduplicate_by_id, row_struct
from tallyhouse.llm.trigram_index import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    build_trigram_query,
)
from tallyhouse.scratch import checkpoint


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    `pattern` is a Java regular expression that must not match the empty string. Capture group
    `group` holds the secret and must extend to the end of the match; use a lookahead for any
    required trailing context. Secrets shorter than `min_length` are dropped. The reported span
    covers the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of some widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{1,40}-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", group=1),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Find secrets in full documents (``doc_id``, ``text``); other columns are ignored.

    Returns ``doc_id``, ``kind``, ``start`` and ``end``. Offsets are zero-based code points, with
    the end exclusive. Each rule yields its leftmost non-overlapping matches; matches from different
    rules may overlap or coincide. Null or empty texts and empty input produce no rows. Null and
    duplicate ids are handled by `deduplicate_by_id`.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    postings = build_postings(
        docs, set().union(*(q.trigrams() for q in index_queries.values()))
    )
    joined = join_sparse(
        docs, checkpoint(find_candidates(postings, index_queries)), "left"
    )

    def evaluate_rule(rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("names", rule.kind)
            if rule.kind in index_queries
            else F.lit(True)
        )
        matches = F.when(
            is_candidate,
            F.when(F.col("text").rlike(rule.pattern), _extract_matches(rule)),
        )
        min_length = F.lit(rule.min_length).alias("min_length")
        return F.struct(
            F.lit(rule.kind).alias("kind"), min_length, matches.alias("matches")
        )

    by_rule = joined.select("doc_id", F.inline(F.array(*map(evaluate_rule, rules))))
    exploded_match = F.posexplode("matches").alias("nth", "match")
    matches = by_rule.select("doc_id", "kind", "min_length", exploded_match)
    end = F.sum("match.advance").over(
        Window.partitionBy("doc_id", "kind").orderBy("nth")
    )
    return (
        matches.withColumns({"start": end - F.col("match.width"), "end": end})
        .filter(F.col("match.length") >= F.col("min_length"))
        .select("doc_id", "kind", "start", "end")
    )


def mask_secrets(
    docs: DataFrame, secrets: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the spans returned by `find_secrets` with `mask`. Ids in `docs` must be unique.

    Overlapping or adjacent spans are merged into one mask. All other columns and rows pass through
    unchanged.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = secrets.withColumn("reached", prev_max_end)
    is_new_span = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    preceding_gap = F.struct(
        F.coalesce("reached", F.lit(0)).alias("from"), F.col("start").alias("to")
    )
    gaps = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(is_new_span, preceding_gap))).alias("gaps"),
        F.max("end").cast("int").alias("tail"),
    )
    joined = join_sparse(docs.select("doc_id", row_struct()), checkpoint(gaps), "left")
    # UTF-32 is fixed-width, so slicing stays linear regardless of how many secrets a text contains.
    has_secrets = F.col("gaps").isNotNull()
    utf32_text = F.encode(F.make_valid_utf8("row.text"), "UTF-32")
    joined = joined.withColumn("wide", evaluate_once(F.when(has_secrets, utf32_text)))

    def append_mask(gap: Column) -> Column:
        gap_bytes = F.substr("wide", 4 * gap["from"] + 1, 4 * (gap["to"] - gap["from"]))
        return F.concat(
            F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32"), F.lit(mask)
        )

    masked_prefix = F.array_join(F.transform("gaps", append_mask), "")
    masked_text = F.concat(masked_prefix, F.substr("row.text", F.col("tail") + 1))
    text = F.when(has_secrets, masked_text).otherwise(F.col("row.text"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return an array with one struct per match of `rule` in ``text``.

    ``advance`` is the distance from the end of the previous match to the end of this one,
    ``length`` is the length of the secret, and ``width`` is the length of the reported span.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    ).cast("array<struct<gap string, whole string, secret string>>")

    def compute_lengths(part: Column) -> Column:
        advance = F.length(part["gap"]) + F.length(part["whole"])
        width = F.length(part["whole" if rule.whole_match else "secret"]).alias("width")
        return F.struct(
            advance.alias("advance"), F.length(part["secret"]).alias("length"), width
        )

    return F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), compute_lengths
    )
