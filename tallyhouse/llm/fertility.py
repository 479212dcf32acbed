"""Document quality filtering based on tokeniser fertility.

A pretrained vocabulary encodes ordinary text efficiently. Text that splits into very short tokens
or raw bytes is usually markup, noise or badly decoded; text that repeats a few tokens is spam, and
text dominated by a single token is a menu or a table. Each document's metrics are compared with
the thresholds for its language or script.

Documents are evaluated independently, so there is no shuffle and no result depends on the rest of
the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.evaluation import first_matching_reason
from tallyhouse.llm.corpus import row_struct
from tallyhouse.llm.vocabularies import (
    Vocabulary,
    load_known_characters,
    resolve_vocabulary_path,
)
from tallyhouse.llm.words import RollingHash, Words, coverage_mask, iter_text_slices

WHITESPACE_BYTES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Unicode blocks containing each script's letters, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF),),
    "cjk": ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)),
    "other": ((0x530, 0x58F), (0x700, 0x1DFF)),
}


@dataclass(frozen=True)
class QualityThresholds:
    """Metric thresholds for acceptable text. Entropies are in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float = 8.0
    max_fallback_share: float = 0.1
    min_entropy: float = 5.0
    min_collision_entropy: float = 0.0


# Keyed by script or script/language; "other" is the fallback for scripts without an entry.
# The thresholds are lenient so that prose with many rare words and names still passes.
DEFAULT_THRESHOLDS = {
    "latin/en": QualityThresholds(2.1, min_collision_entropy=4.5),
    "latin/de": QualityThresholds(2.0, min_collision_entropy=4.5),
    "latin/es": QualityThresholds(1.95, min_collision_entropy=4.5),
    "latin/fr": QualityThresholds(1.95, min_collision_entropy=4.5),
    "latin": QualityThresholds(1.6, max_fallback_share=0.2, min_collision_entropy=4.0),
    "cyrillic": QualityThresholds(1.5),
    "greek": QualityThresholds(1.2),
    "hebrew": QualityThresholds(1.0, min_entropy=4.5),
    "arabic": QualityThresholds(1.0, min_entropy=4.5),
    "cjk": QualityThresholds(0.5, max_chars_per_token=4.0, max_fallback_share=0.6),
    "other": QualityThresholds(0.3, max_fallback_share=1.0, min_entropy=3.0),
}


@dataclass(frozen=True)
class QualityRules:
    """Tokeniser settings and rejection thresholds for the quality filter.

    `vocabulary` is used to compute characters per token and entropy. `fallback_vocabulary` is a
    SentencePiece model with byte fallback for unknown characters. Both are files in
    `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[str, QualityThresholds] = field(
        default_factory=DEFAULT_THRESHOLDS.copy
    )
    vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    fallback_vocabulary: str = "piece_bpe_32k.model"
    tokenizer_dir: str | None = None


_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FERTILITY_FIELDS = {
    "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(),
    "fallback_share": pa.float64(),
    "token_entropy": pa.float64(),
    "collision_entropy": pa.float64(),
    "script": pa.utf8(),
}
_METRICS_TYPE = pa.struct(dict.fromkeys(_COUNT_COLUMNS, pa.int64()) | _FERTILITY_FIELDS)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each document.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns ``doc_id`` with:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of
      `SYMBOLS`; ``n_dup_lines``, non-blank lines that duplicate an earlier line; and
      ``n_repeat_words``, words in a three-word window that occurs more than once;
    - ``base_failed``, true if the text is too short or repetitive for its ratios to be meaningful;
      ``kept``; and ``reason``, the first rule that failed;
    - ``n_tokens``, ``chars_per_token`` and ``token_entropy``; ``collision_entropy``, the Renyi
      entropy of order 2, which a single dominant token lowers regardless of text length;
      ``fallback_share``, the fraction of characters that are non-whitespace and need byte
      fallback; and ``script``, the most common script among the letters.

    Null text is treated as empty: all metrics are zero and it fails as too short. Text without
    letters counts as Latin. A null or unknown language falls back to its script's thresholds.
    Thresholds are inclusive. Rows with a null or duplicate id are evaluated like any other. Texts
    are never truncated, and empty input returns no rows.
    """
    with_metrics = docs.select(
        "doc_id", "lang", _metrics_column(docs.sparkSession, rules)
    )
    return with_metrics.select(
        "doc_id",
        *(f"measures.{name}" for name in _COUNT_COLUMNS),
        _base_rejection_reason(rules).isNotNull().alias("base_failed"),
        _rejection_reason(rules).isNull().alias("kept"),
        _rejection_reason(rules).alias("reason"),
        *(f"measures.{name}" for name in _FERTILITY_FIELDS),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    with_metrics = docs.select(
        row_struct(), "lang", _metrics_column(docs.sparkSession, rules)
    )
    return with_metrics.where(_rejection_reason(rules).isNull()).select("row.*")


def _base_rejection_reason(rules: QualityRules) -> Column:
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    return first_matching_reason(
        too_short=n_words < rules.min_words,
        repetitive=100 * n_repeat_words > rules.max_repeat_percent * n_words,
    )


def _rejection_reason(rules: QualityRules) -> Column:
    metrics = F.col("measures")
    thresholds = _lookup_thresholds(rules.bands)
    fertility_reason = first_matching_reason(
        short_tokens=metrics.chars_per_token < thresholds.min_chars_per_token,
        long_tokens=metrics.chars_per_token > thresholds.max_chars_per_token,
        byte_fallback=metrics.fallback_share > thresholds.max_fallback_share,
        low_entropy=metrics.token_entropy < thresholds.min_entropy,
        dominant_token=metrics.collision_entropy < thresholds.min_collision_entropy,
    )
    return F.coalesce(_base_rejection_reason(rules), fertility_reason)


def _lookup_thresholds(thresholds: Mapping[str, QualityThresholds]) -> Column:
    def to_struct(entry: QualityThresholds) -> Column:
        return F.struct(
            *(F.lit(float(value)).alias(name) for name, value in asdict(entry).items())
        )

    by_key = F.map_from_arrays(
        F.lit(list(thresholds)), F.array(*map(to_struct, thresholds.values()))
    )
    keys = (
        F.concat_ws("/", "measures.script", "lang"),
        F.col("measures.script"),
        F.lit("other"),
    )
    return F.coalesce(*(F.try_element_at(by_key, key) for key in keys))


def _metrics_column(spark: SparkSession, rules: QualityRules) -> Column:
    vocabulary = Vocabulary(
        spark, resolve_vocabulary_path(rules.vocabulary, rules.tokenizer_dir)
    )
    known_chars = load_known_characters(
        resolve_vocabulary_path(rules.fallback_vocabulary, rules.tokenizer_dir)
    )

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        char_classes = _build_character_classes(known_chars)
        chunks = (
            _compute_text_metrics(texts[rows], vocabulary, char_classes)
            for rows in iter_text_slices(texts)
        )
        return pa.array([row for chunk in chunks for row in chunk], _METRICS_TYPE)

    # Mark the UDF nondeterministic so that Spark does not inline it into every downstream filter.
    return compute_metrics.asNondeterministic()(F.make_valid_utf8("text")).alias(
        "measures"
    )


def _compute_text_metrics(
    texts: pa.Array, vocabulary: Vocabulary, char_classes: np.ndarray
) -> Iterator[dict]:
    words = Words(texts)
    repeat_counts = _count_repeated_words(words)
    token_ids, token_offsets = vocabulary.encode(texts)
    scripts = list(SCRIPT_RANGES)
    for row, (start, end) in enumerate(pairwise(words.text_bounds)):
        raw = words.data[start:end].tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        class_counts = np.bincount(
            char_classes.take(code_points), minlength=2 * len(scripts) + 2
        ).reshape(-1, 2)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        tokens = token_ids[token_offsets[row] : token_offsets[row + 1]]
        token_probs = np.unique(tokens, return_counts=True)[1] / len(tokens)
        yield {
            "n_words": words.counts[row],
            "word_chars": len(code_points) - _count_bytes(raw, WHITESPACE_BYTES),
            "n_symbols": _count_bytes(raw, SYMBOLS),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeat_counts[row],
            "n_tokens": len(tokens),
            "chars_per_token": len(code_points) / max(len(tokens), 1),
            "fallback_share": class_counts[:, 1].sum() / max(len(code_points), 1),
            "token_entropy": float(token_probs @ np.log2(1 / token_probs)),
            "collision_entropy": float(np.log2(1 / (token_probs @ token_probs or 1))),
            "script": scripts[class_counts[1:].sum(axis=1).argmax()],
        }


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices, starts = words.windows(REPEAT_WINDOW)
    hashes = RollingHash(words.hashes()).between(starts, starts + REPEAT_WINDOW)
    per_text_hashes = hashes + text_indices.astype(np.uint64)
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return words.count_by_text(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    )


def _count_bytes(raw: bytes, byte_values: bytes) -> int:
    return len(raw) - len(raw.translate(None, byte_values))


def _build_character_classes(known_chars: list[int]) -> np.ndarray:
    """Map each code point to twice its 1-based script index, plus 1 if it needs byte fallback."""
    char_classes = np.ones(sys.maxunicode + 1, np.uint8)
    char_classes[[*known_chars, *WHITESPACE_BYTES]] = 0
    for script_index, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            char_classes[first : last + 1] += 2 * script_index
    return char_classes
