"""DataFrame helpers shared by the corpus operators. All use built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import salted_join
from tallyhouse.scratch import checkpoint

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit words in the bitmap that `join_sparse` broadcasts.
BITMAP_WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a directory of part files, from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame that is embedded in the query plan and needs no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def id_bitmap_block(key: str) -> Column:
    """Return the index of the 64-id bitmap block that contains the id."""
    return F.shiftright(F.col(key).cast("long"), 6)


def id_bitmask(key: str) -> Column:
    """Return a 64-bit mask for the id's position within its `id_bitmap_block`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int")
    )


def join_sparse(
    rows: DataFrame, lookup: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join wide `rows` to a sparse `lookup` table, shuffling only the rows that may match.

    The lookup's integer ids are encoded in a broadcast bitmap of at most `BITMAP_WORDS` words.
    Only rows whose bit is set enter the join; false positives are shuffled unnecessarily but never
    affect the result. `lookup` is read twice, so it should be checkpointed.
    `how` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    candidates, unmatched = _split_by_bitmap(rows, lookup, key)
    joined = candidates.join(lookup.hint("merge"), key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _split_by_bitmap(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match one of `ids` and those that definitely do not."""
    word_index = F.pmod(id_bitmap_block(key), F.lit(BITMAP_WORDS))
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(id_bitmask(key)).alias("_bits")
    )
    probed = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_hit = F.coalesce(F.col("_bits").bitwiseAND(id_bitmask(key)), F.lit(0)) != 0
    hits, misses = (
        probed.filter(cond).drop("_word", "_bits") for cond in (is_hit, ~is_hit)
    )
    return hits, misses


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on `key`, for operators that rely on it as a unique row identifier.

    Rows with a null id are dropped. For each duplicate id the greatest row is kept, comparing
    columns in order with nulls first. If there are no duplicates, only the id column is shuffled.
    Partial aggregation reduces a skewed id to one row per task before the shuffle.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_ids = rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return rows
    candidates, unique_rows = _split_by_bitmap(rows, checkpoint(duplicate_ids), key)
    deduplicated = (
        candidates.select(key, row_struct()).groupBy(key).agg(F.max("row").alias("row"))
    )
    return unique_rows.unionByName(deduplicated.select("row.*"))


def find_exact_duplicates(digests: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return ids that share a ``digest`` with a smaller id, with the smallest as ``original``."""
    originals = (
        digests.groupBy("digest")
        .agg(F.min(key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    matched = salted_join(digests.select(key, "digest"), originals, ["digest"])
    return checkpoint(
        matched.filter(F.col(key) != F.col("original")).select(key, "original")
    )
