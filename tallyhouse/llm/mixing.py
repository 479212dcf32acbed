"""Mix sources to target weights, in fixed-length blocks of words.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Randomly assign the slots of the output shards to sources. A shard's source counts are
   multinomial, conditioned on each source getting exactly its quota over all shards.
3. Map a source's n-th slot to the n-th block of a pseudorandom permutation, reshuffled every
   epoch, so blocks are sampled without replacement within an epoch.
4. Join slots to blocks on that index.

Only sizes and spans are shuffled; `build_mixed_blocks` and `build_mixed_documents` fetch the text
last. All randomness is hashed from the seed, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    join_sparse,
    deduplicate_by_id,
    row_struct,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

_SHUFFLE_ROUNDS = 32
_SLOTS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Size and layout of a mix.

    The word budget is `share` times the corpus size. No word is sampled more than `max_epochs`
    times.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    `documents` has each ``doc_id`` with its ``source``, ``size`` in words, and its source's
    ``source_size`` and ``target``. Each row of `spans` maps ``length`` words of ``doc_id``,
    beginning at word ``start``, to word ``offset`` of the block at ``shard`` and ``slot``, in
    the given ``epoch`` of its ``source``. All indices are zero-based.
    """

    documents: DataFrame
    spans: DataFrame


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([*map(float, weights.values())])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, ordered by name."""
    return F.lit([*map(float, weights)])[F.col("source_number") % len(weights)]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``text``, ``source``); other columns are ignored.

    `weight` is an expression over ``source``, ``source_size`` and ``source_number`` (the source's
    zero-based index in name order). The budget is allocated by weight, with each source capped at
    `max_epochs` times its size and the excess redistributed among the others. Each source
    contributes exactly its target, rounded to whole words. Only a source's final block and the
    last block sampled from it can be partial.

    Null is treated as a separate source, numbered last. Null or blank texts have size 0 and are
    never sampled, nor are sources with a null or non-positive weight. Null and duplicate ids are
    handled by `deduplicate_by_id`. A long text spans as many blocks as needed, and a corpus with
    no words produces no spans.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to make the join key null-safe.
    sizes = checkpoint(
        docs.select("doc_id", F.struct("source").alias("key"), size.alias("size"))
    )
    sources = _with_targets(sizes, weight, config)
    slots = _assign_blocks(_assign_slots(sources, config), config)
    spans = _block_spans(sizes, config).join(slots, ["key", "block"])
    length = F.least("length", F.col("wanted") - F.col("offset")).alias("length")
    return MixPlan(
        documents=lookup_join(sizes, sources, ["key"]).select(
            "doc_id", "key.source", "size", "source_size", "target"
        ),
        spans=spans.filter("offset < wanted").select(
            "shard", "slot", "offset", "key.source", "epoch", "doc_id", "start", length
        ),
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as training blocks with ``shard``, ``slot``, ``source`` and ``words``."""
    span = F.struct("shard", "slot", "source", "offset", "start", "length")
    spans_by_doc = checkpoint(
        plan.spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    )
    texts = join_sparse(deduplicate_by_id(docs.select("doc_id", "text")), spans_by_doc)
    tokenized = texts.select(
        "spans",
        evaluate_once(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias(
            "all"
        ),
    )
    span_words = tokenized.select(
        F.inline(
            F.transform(
                "spans", lambda x: x.withField("words", _slice_span(F.col("all"), x))
            )
        )
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "words")))
    return span_words.groupBy("shard", "slot", "source").agg(
        F.flatten(sorted_spans.words).alias("words")
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as rows of `docs`, with one row per document and epoch that samples it.

    `docs` must have unique ids. If an epoch samples only part of a document, its ``text`` is
    reduced to the sampled words.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    doc_epochs = plan.spans.groupBy("doc_id", "epoch").agg(
        spans.alias("spans"), F.sum("length").alias("taken")
    )
    partial_spans = F.struct(
        F.when(F.col("taken") < F.col("size"), F.col("spans")).alias("spans")
    )
    with_sizes = doc_epochs.join(plan.documents.select("doc_id", "size"), "doc_id")
    epochs_by_doc = checkpoint(
        with_sizes.groupBy("doc_id").agg(F.collect_list(partial_spans).alias("passes"))
    )

    sampled_docs = join_sparse(docs.select("doc_id", row_struct()), epochs_by_doc)
    is_partial = F.col("spans").isNotNull()
    spaced_words = F.when(
        is_partial,
        F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        ),
    )
    exploded = sampled_docs.select("row", F.inline("passes")).withColumn(
        "all", evaluate_once(spaced_words)
    )
    sampled_text = F.array_join(
        F.flatten(F.transform("spans", lambda x: _slice_span(F.col("all"), x))), ""
    )
    text = F.when(is_partial, sampled_text).otherwise(F.col("row.text"))
    return exploded.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to ``size - 1``, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _with_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, iteratively redistributing the excess of capped sources."""
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    named = sources.withColumn("source", F.col("key.source"))
    numbered = with_global_row_number(
        named, [F.asc_nulls_last("source")], "source_number"
    )
    sources, metrics = checkpoint_with_metrics(
        numbered.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        words=F.sum("source_size"),
    )
    budget = config.share * (metrics["words"] or 0)
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(cap, F.col("weight") * words_per_weight).alias("target")
            return sources.select("key", "source_number", "source_size", target)
        words_per_weight = next_words_per_weight


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign output slots to sources, numbering each source's slots in output order as ``draw``."""
    size, quota = F.col("source_size"), F.col("quota")
    slot_count = _div(quota, size) * _count_blocks(size, config) + _count_blocks(
        quota % size, config
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        quota > 0
    )
    quotas = quotas.withColumn("tickets", F.when(size > 0, slot_count))
    quotas, metrics = checkpoint_with_metrics(
        with_running_aggregates(quotas, [], ["source_number"], end=F.col("tickets")),
        slots=F.sum("tickets"),
    )
    # Explode the slot indices in two stages so a large source is not expanded by a single task.
    source_cols = ("key", "source_size", "quota")
    last_index = F.col("end") - 1
    chunk_starts = F.sequence(
        F.col("end") - F.col("tickets"), last_index, F.lit(_SLOTS_PER_ROW)
    )
    chunks = _repartition_for_permutation(
        quotas.withColumn("first", F.explode(chunk_starts))
    )
    indices = F.sequence(
        "first", F.least(F.col("first") + _SLOTS_PER_ROW - 1, last_index)
    )
    position = permute_index(
        F.col("ticket"), F.lit(metrics["slots"] or 1), F.lit(config.seed)
    )
    positions = chunks.withColumn("ticket", F.explode(indices)).withColumn(
        "place", position
    )

    shard = _div(F.col("place"), config.shard_blocks)
    slot = F.col("place") % config.shard_blocks
    slots_by_shard = positions.groupBy(*source_cols, shard.alias("shard")).agg(
        F.sort_array(F.collect_list(slot)).alias("slots"), F.count("*").alias("count")
    )
    running_counts = with_running_aggregates(
        slots_by_shard, ["key"], ["shard"], drawn=F.col("count")
    )
    slots = running_counts.select("*", F.posexplode("slots").alias("nth", "slot"))
    draw_index = F.col("drawn") - F.col("count") + F.col("nth")
    return slots.select(*source_cols, "shard", "slot", draw_index.alias("draw"))


def _assign_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``block`` to each slot, with its source's remaining word quota as ``wanted``."""
    size = F.col("source_size")
    blocks_per_epoch = _count_blocks(F.col("source_size"), config)
    slots = _repartition_for_permutation(slots).withColumns(
        {
            "epoch": _div(F.col("draw"), blocks_per_epoch),
            "turn": F.col("draw") % blocks_per_epoch,
        }
    )
    epoch = F.col("epoch")
    step = F.col("turn")
    full_blocks = _div(size, config.block_words)
    shuffled = permute_index(
        step, full_blocks, F.xxhash64("key", epoch, F.lit(config.seed))
    )
    # A partial block comes last in each epoch, so the words sampled so far follow from the step.
    block = F.when(step < full_blocks, shuffled).otherwise(step)
    remaining_words = F.col("quota") - epoch * size - step * config.block_words
    return slots.select(
        "key",
        "shard",
        "slot",
        "epoch",
        remaining_words.alias("wanted"),
        evaluate_once(block).alias("block"),
    )


def _block_spans(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's documents into spans at block boundaries."""
    order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    doc_offsets = with_running_aggregates(
        sizes.filter("size > 0"), ["key"], order, end=F.col("size")
    )
    doc_start = F.col("end") - F.col("size")
    doc_end = F.col("end")
    block_words = config.block_words
    blocks = F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "key",
        "block",
        "doc_id",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_words) - span_start).alias("length"),
    )


def _repartition_for_permutation(df: DataFrame) -> DataFrame:
    """Repartition before a permutation, since Spark would process such small rows in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _slice_span(words: Column, span: Column) -> Column:
    return F.slice(words, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _count_blocks(word_count: Column, config: MixConfig) -> Column:
    return _div(word_count + config.block_words - 1, config.block_words)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
