"""Pack tokenised documents into fixed-length sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset-based subset-sum search over the
other lengths finds the combination that fills it best, and those pieces are removed (Fleszar
and Hindi, "New heuristics for one-dimensional bin-packing", 2002).

Pieces are randomly partitioned into equal pools of bounded size, and each pool is packed by one
task that reads only the lengths. A pool has the same length distribution as the corpus, so
partitioning costs about one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import row_struct
from tallyhouse.llm.vocabularies import Vocabulary
from tallyhouse.llm.words import (
    lengths_to_offsets,
    unflatten_bytes,
    expand_ranges,
    split_batches,
)
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.scratch import checkpoint_with_metrics

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
POOL_PIECES = 50_000

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each row's ``text``, append `eos_id`, and split it only if it exceeds `capacity`.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). All but a document's first
    piece are full. Null or empty text yields only the EOS token. Rows with null or duplicate ids
    are kept, so a document sampled twice is packed twice. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = vocabulary.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
            row_indices, piece_indices = expand_ranges(
                np.zeros_like(remainders), full_pieces + 1
            )
            ends = remainders[row_indices] + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            tokens = unflatten_bytes(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            )
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices,
                ends - lengths,
                lengths,
                tokens,
            ]
            yield pa.record_batch(columns, schema=_PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and ``offset``.

    Existing columns with those two names are overwritten; all others pass through. Offsets are
    contiguous from 0; sequence ids may have gaps. The result does not depend on input
    partitioning, except that pieces equal in all three columns may swap positions. A length that
    is null or outside 1 to `capacity` fails the job. Empty input returns no rows.
    """
    keyed, metrics = checkpoint_with_metrics(
        pieces.select(F.monotonically_increasing_id().alias("key"), row_struct()),
        rows=F.count("*"),
    )
    sizes = keyed.select("key", "row.doc_id", "row.piece", "row.length")
    identity_cols = "doc_id", "piece", "length"
    shuffled = with_global_row_number(
        sizes, [F.xxhash64(*identity_cols), *identity_cols], "position"
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("position")
        bins, offsets = pack_into_bins(pool["length"].to_pylist(), capacity)
        # Positions are unique across pools, so they can serve as sequence ids.
        sequence_ids = pool["position"].take(bins)
        return pa.table(
            {"key": pool["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pool_id = (
        F.col("position") % max(1, math.ceil(metrics["rows"] / pool_pieces))
    ).alias("pool")
    pools = shuffled.select(pool_id, "position", "key", "length").groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "key bigint, sequence_id bigint, offset bigint"
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    packed = keyed.join(assignments.hint("shuffle_hash"), "key")
    return packed.select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences with ``ids``, ``doc_ids`` and ``lengths``."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
        F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def pack_into_bins(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin."""
    items_by_length = defaultdict(list)
    for item, length in enumerate(lengths):
        items_by_length[length].append(item)
    if not all(length in range(1, capacity + 1) for length in items_by_length):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_index, bin_lengths in enumerate(_fill_bins(Counter(lengths), capacity)):
        offset = 0
        for length in bin_lengths:
            item = items_by_length[length].pop()
            bins[item], offsets[item] = bin_index, offset
            offset += length
    return bins, offsets


def _fill_bins(length_counts: Counter, capacity: int) -> Iterator[list[int]]:
    """Yield the lengths in each bin, reusing a combination while enough pieces remain."""
    available = sorted(length_counts)
    while available:
        longest = available[-1]
        length_counts[longest] -= 1
        bin_lengths = [
            longest,
            *solve_subset_sum(available, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = Counter(bin_lengths)
        repeats = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                available.remove(length)
        yield from [bin_lengths] * repeats


def solve_subset_sum(
    available: Sequence[int], length_counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Select the lengths with the largest sum up to `max_sum`, limited by `length_counts`.

    `available` must be sorted in ascending order. Bit ``n`` of the bitset is set if some subset
    sums to ``n``. Long pieces are tried first and the search stops at an exact fit, which saves
    short pieces for filling gaps in later bins.
    """
    mask = (1 << max_sum + 1) - 1
    reachable_sums, steps = 1, []
    for length in reversed(available[: bisect_right(available, max_sum)]):
        for _ in range(min(length_counts[length], max_sum // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> max_sum:
            break
    selected = []
    remaining = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]
