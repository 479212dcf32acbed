"""NumPy-based word tokenization and n-gram hashing of Arrow text batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20

# Odd multipliers with well-mixed bits; the two bases give two independent hashes of an n-gram.
FIRST_HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0x94D049BB133111EB


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about `SLICE_BYTES` of text, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, slice_starts = np.unique(np.cumsum(sizes) // SLICE_BYTES, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to about `SLICE_BYTES` of ``text`` each; a longer text is kept whole."""
    return (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has `counts[t]` words starting at word
    index `first[t]`, and its bytes start at offset `text_bounds[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.text_bounds)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        words = unflatten_bytes(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word n-gram in each text."""
        return expand_ranges(self.first, np.maximum(self.counts - width + 1, 0))

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[self.first + self.counts] - prefix_sums[self.first]


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = FIRST_HASH_BASE) -> None:
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(size, base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(size + 1, pow(base, -1, 1 << 64), np.uint64).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of the words in each half-open range ``[start, end)``."""
        sums = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        mixed = (sums ^ (sums >> 32)) * np.uint64(SECOND_HASH_BASE)
        return mixed ^ (mixed >> 29)
