import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.vocabularies import Vocabulary, resolve_vocabulary_path
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, resolve_vocabulary_path(packing.VOCABULARY))


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, *span in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        *offsets, size = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == offsets and size <= capacity
    return len(sequences)


@given(lengths=st.lists(st.integers(1, 30), max_size=9), room=st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(lengths, room):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    selected = packing.solve_subset_sum(sorted(set(lengths)), Counter(lengths), room)
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= room)


def test_finds_optimal_packing_where_first_fit_decreasing_needs_extra_bin():
    bins, _ = packing.pack_into_bins([5, 4, 3, 3, 3, 2], 10)
    assert set(bins) == {0, 1}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_into_bins([3, length], 10)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * size for size in (62, 63, 64, 127)),
        generate_text(20_000, 1),
    ]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, texts), vocabulary, capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64, pool_pieces=100)
    sequences = dict(
        collect_rows(packing.build_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        tokens_by_doc[row.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(packing.VOCABULARY))
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(6000)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = table(spark, "doc_id bigint, piece int, length bigint", rows)
    packed_df = packing.pack_pieces(pieces_df, pool_pieces=2000)
    assert (
        validate_and_count_sequences(packed_df, 2048) <= sum(lengths) / 2048 * 1.002 + 3
    )
    assert collect_rows(
        packing.pack_pieces(pieces_df.coalesce(1), pool_pieces=2000)
    ) == collect_rows(packed_df)


def test_packs_null_and_duplicate_ids_and_handles_empty_input(spark, vocabulary):
    docs = make_documents_df(spark, [(None, "a"), *[(1, "a")] * 5])
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, vocabulary), capacity=4
    )
    assert packed_df.count() == 6 and validate_and_count_sequences(packed_df, 4) == 3
    empty_df = packing.tokenize_into_pieces(documents(spark, []), vocabulary)
    assert packing.pack_pieces(empty_df).collect() == []
