"""Remove passages that already occur in an earlier document, using iterative length doubling.

Shuffling every full-length window would move several times the corpus size. Instead, each window
is represented by a short *probe* (a minimizer) within it. The probe depends only on the window's
words, so identical windows have identical probes and adjacent windows usually share one. In each
iteration:

- if a probe occurs in only one document, none of its windows are duplicates;
- if the span covered by a probe's windows matches the one in the first document containing that
  probe, all of those windows are marked as duplicates;
- any other shared probe is doubled in length for the next iteration.

Once the probes reach the window length, no candidates remain. Word sequences are considered equal
if two independent 64-bit hashes match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import join_sparse, deduplicate_by_id
from tallyhouse.llm.words import (
    SECOND_HASH_BASE,
    RollingHash,
    Words,
    coverage_mask,
    expand_ranges,
    split_batches,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

# The probe at word offset `at` represents `count` consecutive windows starting at word `first`.
# `probe` is the hash of the probe's words; `stretch` is the hash of all words in those windows.
_LOCATION_FIELDS = ("at", "first", "count")
_PROBE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "probe", "stretch"), pa.int64())
    | dict.fromkeys(_LOCATION_FIELDS, pa.int32())
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_words", "n_removed"), pa.int64())
    | {"removed": _SPANS_TYPE, "text": pa.utf8()}
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Windows are compared against the original input, so a passage is kept only in its first
    document; duplicates within a single document are not removed. The initial probe length is
    `window` halved `doublings` times; this affects performance but not the result.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word spans (zero-based, end exclusive) and the remaining
    ``text``. Words are removed together with their trailing whitespace. Null text is returned as an
    empty string. Null and duplicate ids are handled by `deduplicate_by_id`. Texts are searched in
    full regardless of length, and empty input produces no rows.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    candidate_docs = docs
    prev_length = 0
    length = math.ceil(window / 2**doublings)
    repeat_dfs = []
    while True:
        probe_fn = partial(
            _generate_probes, window=window, shorter=prev_length, length=length
        )
        probes = checkpoint(
            candidate_docs.mapInArrow(probe_fn, from_arrow_schema(_PROBE_SCHEMA))
        )
        classified, metrics = checkpoint_with_metrics(
            _classify_probes(probes), documents=F.count_if(F.size("candidates") > 0)
        )
        repeat_dfs.append(
            classified.where(F.size("repeats") > 0).select("doc_id", "repeats")
        )
        if not metrics["documents"] or length == window:
            break
        candidates = classified.where(F.size("candidates") > 0).select(
            "doc_id", "candidates"
        )
        candidate_docs = join_sparse(docs, candidates)
        prev_length = length
        length = min(2 * length, window)

    by_document = reduce(DataFrame.union, repeat_dfs).groupBy("doc_id")
    repeats = checkpoint(
        by_document.agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    )
    joined = join_sparse(docs, repeats, "left")
    return joined.mapInArrow(
        partial(_remove_repeats, window=window), from_arrow_schema(_RESULT_SCHEMA)
    )


def _classify_probes(probes: DataFrame) -> DataFrame:
    """Return each document's confirmed ``repeats`` and the ``candidates`` that need a longer probe."""
    shared_probes = (
        probes.groupBy("probe")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last_user"),
            F.min_by("stretch", "doc_id").alias("owner_stretch"),
            (F.min("stretch") != F.max("stretch")).alias("varies"),
        )
        .where("owner < last_user")
        .drop("last_user")
    )
    is_repeat = (F.col("doc_id") > F.col("owner")) & (
        F.col("stretch") == F.col("owner_stretch")
    )
    matched = salted_join(probes, checkpoint(shared_probes), ["probe"]).where(
        is_repeat | F.col("varies")
    )
    return matched.groupBy("doc_id").agg(
        F.collect_list(F.when(is_repeat, F.struct("first", "count"))).alias("repeats"),
        F.collect_list(F.when(~is_repeat, F.struct(*_LOCATION_FIELDS))).alias(
            "candidates"
        ),
    )


def _generate_probes(
    batches: Iterable[pa.RecordBatch], window: int, shorter: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield probes of `length` words.

    `shorter` is the previous iteration's probe length. If it is 0, probes are generated for all
    windows; otherwise the existing candidate probes are extended.
    """
    for batch in split_batches(batches):
        words = Words(batch["text"])
        word_hashes = words.hashes()
        probe_hashes = RollingHash(word_hashes)
        span_hashes = RollingHash(word_hashes, SECOND_HASH_BASE)
        if shorter:
            row_indices, starts, probe_starts = _candidate_windows(
                batch["candidates"], words
            )
            probe_starts = _extend_probes(probe_starts, starts, window, shorter, length)
        else:
            row_indices, starts = words.windows(window)
            probe_starts = _find_minimizers(probe_hashes, len(words), window, length)[
                starts
            ]

        run_starts = np.flatnonzero(
            (np.diff(probe_starts, prepend=-1) != 0)
            | (np.diff(starts, prepend=-1) != 1)
        )
        counts = np.diff(run_starts, append=len(probe_starts))
        row_indices = row_indices[run_starts]
        starts = starts[run_starts]
        probe_starts = probe_starts[run_starts]
        columns = [
            batch["doc_id"].to_numpy()[row_indices],
            probe_hashes.between(probe_starts, probe_starts + length).view(np.int64),
            span_hashes.between(starts, starts + counts - 1 + window).view(np.int64),
            probe_starts - words.first[row_indices],
            starts - words.first[row_indices],
            counts,
        ]
        yield pa.record_batch(columns, schema=_PROBE_SCHEMA)


def _find_minimizers(
    hashes: RollingHash, n_words: int, window: int, length: int
) -> np.ndarray:
    """Return the start of each window's minimizer: its leftmost lowest-hash n-gram of `length` words."""
    starts = np.arange(max(n_words - length + 1, 0), dtype=np.uint64)
    min_keys = hashes.between(starts, starts + length) >> 32 << 32 | starts
    covered = 1
    ngrams_per_window = window - length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return min_keys.astype(np.uint32).astype(np.int64)


def _candidate_windows(
    candidates: pa.ListArray, words: Words
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset and current probe offset of each candidate window."""
    row_indices, locations = _flatten(candidates)
    parent_indices, starts = expand_ranges(
        words.first[row_indices] + locations["first"], locations["count"]
    )
    return (
        row_indices[parent_indices],
        starts,
        (words.first[row_indices] + locations["at"])[parent_indices],
    )


def _extend_probes(
    probe_starts: np.ndarray,
    starts: np.ndarray,
    window: int,
    old_len: int,
    new_len: int,
) -> np.ndarray:
    """Extend each probe within its window: to the right if it fits, else left, else on both sides."""
    return np.where(
        probe_starts + new_len <= starts + window,
        probe_starts,
        np.maximum(probe_starts + old_len - new_len, starts),
    )


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    structs = lists.flatten()
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }


def _remove_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        row_indices, locations = _flatten(batch["repeats"])
        starts = words.first[row_indices] + locations["first"]
        is_removed = coverage_mask(
            starts, starts + locations["count"] - 1 + window, len(words)
        )
        spans, texts = zip(
            *(_remove_words(words, row, is_removed) for row in range(len(batch)))
        )
        columns = [
            batch["doc_id"],
            words.counts,
            words.count_by_text(is_removed),
            spans,
            texts,
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _remove_words(
    words: Words, row: int, is_removed: np.ndarray
) -> tuple[list[tuple], str]:
    word_slice = slice(words.first[row], words.first[row] + words.counts[row])
    text_start, text_end = words.text_bounds[row : row + 2]
    span_bounds = np.flatnonzero(
        np.diff(is_removed[word_slice], prepend=False, append=False)
    )
    offsets = [
        text_start,
        *np.append(words.starts[word_slice], text_end)[span_bounds],
        text_end,
    ]
    retained_bytes = b"".join(
        words.data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return list(zip(span_bounds[::2], span_bounds[1::2])), retained_bytes.decode(
        errors="replace"
    )
