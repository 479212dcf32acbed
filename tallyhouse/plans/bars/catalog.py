"""Search and update the drink catalog, which maps each drink to the glass it is served in.

Staff enter names inconsistently, so a drink matches every entry whose name contains it, ignoring
case. Exact matches rank first, followed by partial matches in catalog order.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import descending, first_per_key, last_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.json_objects import with_json_object, mask_string_elements
from tallyhouse.operators.reshape import repartition_small_scan
from tallyhouse.operators.search import substring_join
from tallyhouse.plans.bars.loads import read_till_rows
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import INITIAL_BATCH, IngestionLog
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tallyhouse.sources.inputs import SCHEMAS, InputSource, read_input
from tallyhouse.sources.outputs import Outputs

_MATCH_ORDER = ("is_partial", "catalog_order")


def find_catalog_matches(drinks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each distinct ``drink`` to its catalog matches, flagging inexact ones ``is_partial``."""
    terms = drinks.select("drink").distinct().withColumn("term", F.lower("drink"))
    entries = catalog.withColumn("name", F.lower("drink_name"))
    matches = substring_join(terms, "term", entries, "name")
    return matches.withColumn("is_partial", F.col("term") != F.col("name")).drop(
        "term", "name"
    )


def find_first_matches(drinks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each matched drink's ``hit_count`` and its top match's order and lowercase glass."""
    matches = find_catalog_matches(drinks, catalog).drop("drink_name")
    first_matches = first_per_key(
        matches, ["drink"], _MATCH_ORDER, hit_count=F.count("*")
    )
    glass_name = F.lower("glass_name").alias("glass_name")
    return first_matches.select("drink", "hit_count", "catalog_order", glass_name)


def with_glass(
    till_rows: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add a ``glass_name`` column, searching the catalog once per distinct drink.

    Rows without a glass are dropped, unless `how` is ``"left"``.
    """
    glasses = (
        find_first_matches(till_rows, catalog).select("drink", "glass_name").dropna()
    )
    return lookup_join(till_rows, glasses, ["drink"], how)


def catalog_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog entries by initial letter (a-z), numbered in catalog order within each letter."""
    # The catalog has a fixed size, so each letter's window partition always fits in one task.
    position = F.row_number().over(
        Window.partitionBy("letter").orderBy("catalog_order")
    )
    return (
        read_input(spark, data_dir, "drink_catalog")
        .withColumn("letter", F.lower(F.substring("drink_name", 1, 1)))
        .filter(F.col("letter").isin(*ascii_lowercase))
        .withColumn("position", position.cast("long"))
        .select("catalog_order", "letter", "position", "drink_name", "glass_name")
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog matches for each drink name entered at the tills."""
    catalog = read_input(spark, data_dir, "drink_catalog")
    matches = find_catalog_matches(read_till_rows(spark, data_dir), catalog)
    # Each window partition is bounded by the catalog size, regardless of sales volume.
    hit_rank = F.row_number().over(Window.partitionBy("drink").orderBy(*_MATCH_ORDER))
    return matches.select(
        F.col("drink").alias("term"),
        "catalog_order",
        "drink_name",
        "glass_name",
        hit_rank.cast("long").alias("hit_rank"),
    )


def catalog_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each drink entered at the tills to its top match's glass, keeping unmatched drinks."""
    drinks = checkpoint(
        read_till_rows(spark, data_dir).select("drink").dropna().distinct()
    )
    matches = find_first_matches(drinks, read_input(spark, data_dir, "drink_catalog"))
    return drinks.join(matches, "drink", "left").fillna(0, "hit_count")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into ``reply``, which is null unless the body is a JSON object."""
    return with_json_object(
        repartition_small_scan(responses), "body", "drinks: array<string>", "reply"
    )


def explode_response_hits(responses: DataFrame) -> DataFrame:
    """Explode responses to one row per hit. ``position`` is 1-based, or 0 if there are no hits."""
    hit_count = F.when(
        F.col("reply").isNotNull(), F.coalesce(F.array_size("reply.drinks"), F.lit(0))
    )
    hits = mask_string_elements(F.col("reply.drinks"), "body", "$.drinks")
    return (
        parse_responses(responses)
        .withColumn("hit_count", hit_count)
        .select("*", F.posexplode_outer(hits).alias("place", "hit"))
        .select(
            "response_id",
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("position"),
            "fetched_at",
            "term",
            "hit_count",
            F.json_tuple("hit", "strDrink", "strGlass").alias(
                "drink_name", "glass_name"
            ),
        )
    )


def explode_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored catalog responses into drinks and glasses, with each response's hit count."""
    return explode_response_hits(read_input(spark, data_dir, "catalog_responses")).drop(
        "fetched_at"
    )


def _get_latest_glass(entries: DataFrame) -> DataFrame:
    recency_order = ["fetched_at", "response_id", descending("position")]
    return last_per_key(
        entries,
        ["drink_key"],
        recency_order,
        in_snapshot=F.bool_or("in_snapshot"),
        snapshot_glass=F.max("snapshot_glass"),
    )


def upsert_drink_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged responses into the catalog snapshot, keeping the latest glass for each drink.

    Names are lowercased. Maintains ``catalog`` and ``quarantined_responses``, merging responses
    logged since the last run. Returns each drink with its ``action``: inserted, updated or
    unchanged.
    """
    outputs = Outputs(spark, output_dir)
    catalog_table = MergeTable(
        spark,
        outputs.path("catalog"),
        """drink_key string, glass_name string, fetched_at timestamp_ntz, response_id bigint,
        position int, in_snapshot boolean, snapshot_glass string""",
        _get_latest_glass,
    )
    quarantine = AppendTable(
        spark, outputs.path("quarantined_responses"), SCHEMAS["catalog_responses"]
    )
    normalized_cols = {
        "drink_key": F.lower("drink_name"),
        "glass_name": F.lower("glass_name"),
    }

    catalog = read_input(spark, data_dir, "drink_catalog").dropna(subset=["drink_name"])
    snapshot = first_per_key(
        catalog.withColumns(normalized_cols), ["drink_key"], ["catalog_order"]
    )
    snapshot_cols = {"in_snapshot": F.lit(True), "snapshot_glass": F.col("glass_name")}
    ingestion_log = IngestionLog(outputs)
    run_concurrently(
        spark,
        lambda: catalog_table.merge(INITIAL_BATCH, snapshot.withColumns(snapshot_cols)),
        lambda: ingestion_log.receive(InputSource(data_dir, "catalog_responses")),
    )
    for batch_id, responses in ingestion_log.batches(catalog_table, quarantine):
        hits = (
            explode_response_hits(responses)
            .withColumns(normalized_cols)
            .dropna(subset=list(normalized_cols))
        )
        invalid_responses = parse_responses(responses).filter(F.col("reply").isNull())
        run_concurrently(
            spark,
            partial(catalog_table.merge, batch_id, hits),
            partial(quarantine.append, batch_id, invalid_responses),
        )
    action = (
        F.when(F.col("in_snapshot").isNull(), "inserted")
        .when(F.col("glass_name").eqNullSafe(F.col("snapshot_glass")), "unchanged")
        .otherwise("updated")
    )
    return catalog_table.read().select(
        "drink_key", "glass_name", "response_id", action.alias("action")
    )
