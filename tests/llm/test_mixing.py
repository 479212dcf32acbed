from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import MixConfig, cycling_weights, named_weights, plan_mix
from tests.compare import collect_rows
from tests.llm.corpora import table, with_conflicting_columns, split_on_whitespace

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(block_words=16, shard_blocks=50)

# Sources are sorted by name, nulls last, so the weights are Z=1, a=2, b=3, empty=1 and null=2.
SIZES = [
    *[("Z", 37)] * 100,
    ("Z", 3000),
    ("a", 100),
    *[("b", 50)] * 30,
    ("empty", 0),
    (None, 1700),
]
TARGETS = {"Z": 5200 / 3, "a": 300, "b": 4500, "empty": 0, None: 10_400 / 3}
ROWS = [
    (
        doc_id,
        "\n".join(f"{doc_id}:{position}" for position in range(size)) or None,
        source,
    )
    for doc_id, (source, size) in enumerate(SIZES)
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(table(spark, SCHEMA, ROWS))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cycling_weights(1, 2, 3), RECIPE)


@pytest.fixture(scope="module")
def blocks(docs, mix):
    return sorted(mixing.build_mixed_blocks(docs, mix).collect())


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(mix):
    assert dict(collect_rows(mix.documents, "source", "target")) == pytest.approx(
        TARGETS
    )


def test_each_source_meets_target_without_repeats_within_an_epoch(blocks):
    sampled = defaultdict(list)
    for block in blocks:
        sampled[block.source] += block.words
    for source, target in TARGETS.items():
        source_words = {
            word
            for _, text, name in ROWS
            if name == source
            for word in split_on_whitespace(text)
        }
        assert (
            len(sampled[source]) == round(target)
            and set(sampled[source]) <= source_words
        )
        for start in range(0, len(sampled[source]), len(source_words) or 1):
            epoch = sampled[source][start : start + len(source_words)]
            assert len(set(epoch)) == len(epoch)


def test_shards_are_contiguous_and_shuffled_with_mostly_full_blocks(blocks):
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert sum(len(block.words) < 16 for block in blocks) <= 10
    counts = Counter(block.shard for block in blocks[:600] if block.source == "b")
    assert len(counts) == 12 and len(set(counts.values())) > 3
    assert all(10 <= count <= 35 for count in counts.values())


def test_mixed_documents_contain_same_words_as_blocks(docs, mix, blocks):
    mixed_df = mixing.build_mixed_documents(docs, mix)
    rows = collect_rows(mixed_df, "doc_id", "text", "source")
    assert mixed_df.columns == docs.columns
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        Counter(word for row in rows for word in split_on_whitespace(row[1]))
        == block_word_counts
    )
    assert rows.count(ROWS[101]) == 3


def test_mix_depends_on_seed_but_not_partitioning(docs, mix, as_if_large):
    repartitioned = plan_mix(docs.repartition(5), cycling_weights(1, 2, 3), RECIPE)
    reseeded = plan_mix(docs, cycling_weights(1, 2, 3), MixConfig(1, 3, 16, 50, seed=1))
    assert (
        collect_rows(repartitioned.spans)
        == collect_rows(mix.spans)
        != collect_rows(reseeded.spans)
    )


def test_handles_unweighted_sources_duplicate_ids_and_budget_above_all_caps(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d", "y"),
        (3, "e", None),
    ]
    mix = plan_mix(
        table(spark, SCHEMA, rows), named_weights({"x": 0.5}), MixConfig(share=10)
    )
    assert collect_rows(mix.documents, "doc_id", "target") == [(1, 6), (2, 0), (3, 0)]
    assert collect_rows(mix.spans, "doc_id", "epoch", "length") == [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, " ", "x")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(table(spark, SCHEMA, rows), F.lit(1))
    assert collect_rows(mix.documents, "size", "target") == [(0, 0)] * len(rows)
    assert mix.spans.collect() == []


def test_permute_index_produces_permutation_for_each_size(spark):
    sizes_df = table(spark, "size bigint", zip([1, 2, 3, 64, 1000]))
    indices_df = sizes_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    permuted_df = indices_df.withColumn(
        "place", mixing.permute_index(F.col("index"), F.col("size"), F.lit(0))
    )
    assert collect_rows(permuted_df, "size", "place") == collect_rows(indices_df)
    assert permuted_df.filter("place = index").count() < 15
