"""Incremental ingestion of unprocessed input rows as numbered batches.

Progress is tracked explicitly rather than inferred from timestamps or ids, so new rows are detected
regardless of their values or file names. Each run that finds changes commits one *delivery*:

- ``files`` logs the files that were added, modified or deleted, each with a stable id. Unchanged
  files are never read again.
- ``fingerprints`` stores a hash of every row read. When files are rewritten or compacted, these
  hashes distinguish previously ingested rows from new ones.
- ``rows`` stages the new rows in batches until the job has loaded them.

A complete delivery is committed by rename, so an interrupted run neither loses nor duplicates rows.
Inputs are treated as append-only: an updated row counts as a new one, and deletes are not propagated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import empty_table, create_small_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.batch_tables import BatchTable
from tallyhouse.sources.inputs import (
    FileSelection,
    InputSource,
    locate_input,
    read_input,
    row_fingerprint,
)
from tallyhouse.sources.outputs import Outputs

Result = TypeVar("Result")

BACKFILL_BATCHES = 3

# Id of the batch that initialises a table before any input is ingested.
INITIAL_BATCH = 0

# batch_id = delivery id (starting at 1) * _IDS_PER_DELIVERY + batch number within the delivery.
_IDS_PER_DELIVERY = 1_000_000

# A deleted file has a null version; `read_in` still points to the delivery with its fingerprints.
_FILE_LOG_SCHEMA = (
    "origin string, version string, file_id bigint, read_in bigint, logged_in bigint"
)
_FINGERPRINT_SCHEMA = "origin string, fingerprint struct<high: bigint, low: int>"


def _assign_single_batch(rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_no", F.lit(0))


class IngestionLog:
    """Tracks what one job has ingested from one input, in the ``deliveries`` directory."""

    def __init__(self, outputs: Outputs) -> None:
        self.spark = outputs.spark
        self.folder = outputs.path("deliveries")
        self._made_here: set[int] = set()

    def take(
        self, source: InputSource, process: Callable[[DataFrame, Outputs], Result]
    ) -> Result | None:
        """Pass any new input rows to `process`, and commit them as ingested once it returns.

        Anything `process` writes to the `Outputs` it receives is committed with the delivery.
        """
        delivery_id = max(self._deliveries(), default=0) + 1
        changes, next_file_ids = self._changed_files(source)
        paths_to_read = [change.origin for change in changes if change.version]
        if not paths_to_read:
            return None

        def build_log_entry(change: Row) -> tuple:
            read_in = delivery_id if change.version else change.read_in
            return (
                change.origin,
                change.version,
                change.file_id or next(next_file_ids),
                read_in,
                delivery_id,
            )

        file_log = create_small_table(
            self.spark, _FILE_LOG_SCHEMA, map(build_log_entry, changes)
        )
        delivery = Outputs(self.spark, f"{self.folder}/unfinished-{uuid.uuid4().hex}")
        changed_files = FileSelection(paths_to_read, file_log)
        rows = read_input(
            self.spark, source.data_dir, source.name, delivery, changed_files
        )
        rows = rows.withColumn("fingerprint", row_fingerprint(self.spark, source))
        new_rows = self._without_known(
            rows, [change for change in changes if change.read_in]
        )
        result, *_ = run_concurrently(
            self.spark,
            lambda: process(new_rows.drop("origin", "fingerprint"), delivery),
            lambda: delivery.replace_table(
                "fingerprints", rows["origin", "fingerprint"]
            ),
            lambda: delivery.replace_table("files", file_log.coalesce(1)),
        )
        files.publish(self.spark, delivery.folder, f"{self.folder}/{delivery_id}")
        self._made_here.add(delivery_id)
        return result

    def receive(
        self,
        source: InputSource,
        assign_batches: Callable[[DataFrame], DataFrame] = _assign_single_batch,
    ) -> None:
        """Stage the source's new rows; `assign_batches` must add a ``batch_no`` below one million."""
        first_batch_id = (max(self._deliveries(), default=0) + 1) * _IDS_PER_DELIVERY

        def stage_rows(rows: DataFrame, delivery: Outputs) -> None:
            numbered = assign_batches(source.convert(rows, delivery))
            batches = numbered.withColumn(
                "batch_id", first_batch_id + F.col("batch_no").cast("long")
            )
            delivery.replace_table("rows", batches.drop("batch_no"), ["batch_id"])

        self.take(source, stage_rows)

    def receive_in_order(self, source: InputSource, arrival: str) -> None:
        """Stage the initial backfill in batches ordered by `arrival`, and later increments as one batch."""
        split_backfill = partial(cut_evenly, arrival=arrival, batches=BACKFILL_BATCHES)
        self.receive(
            source, _assign_single_batch if self._deliveries() else split_backfill
        )

    def staged(self, after: int = INITIAL_BATCH) -> dict[int, str]:
        """Map each staged batch id greater than `after` to its directory, oldest first."""
        recent_ids = [
            delivery_id
            for delivery_id in self._deliveries()
            if delivery_id >= after // _IDS_PER_DELIVERY
        ]
        batch_dirs = {
            int(
                name.removeprefix("batch_id=")
            ): f"{self.folder}/{delivery_id}/rows/{name}"
            for delivery_id in recent_ids
            for name in files.list_names(
                self.spark, f"{self.folder}/{delivery_id}/rows"
            )
            if name.startswith("batch_id=")
        }
        return {
            batch_id: batch_dirs[batch_id]
            for batch_id in sorted(batch_dirs)
            if batch_id > after
        }

    def batches(self, *tables: BatchTable) -> Iterator[tuple[int, DataFrame]]:
        """Yield each staged batch that at least one of `tables` has not loaded.

        Load each batch before requesting the next, since advancing may delete its staged files.
        """
        last_loaded_id = min(table.last_batch() or INITIAL_BATCH for table in tables)
        for batch_id, batch_dir in self.staged(last_loaded_id).items():
            yield batch_id, self.spark.read.parquet(batch_dir)
            self.release(batch_id, batch_dir)

    def release(self, batch_id: int, batch_dir: str) -> None:
        """Delete the staged files of a loaded batch, but only if the current run staged it."""
        if batch_id // _IDS_PER_DELIVERY in self._made_here:
            files.remove_working_folder(self.spark, batch_dir)

    def _deliveries(self) -> list[int]:
        return [
            int(name)
            for name in files.list_names(self.spark, self.folder)
            if name.isdigit()
        ]

    def _read(self, delivery_ids: list[int], table: str, schema: str) -> DataFrame:
        if not delivery_ids:
            return empty_table(self.spark, schema)
        paths = (f"{self.folder}/{delivery_id}/{table}" for delivery_id in delivery_ids)
        return self.spark.read.schema(schema).parquet(*paths)

    def _changed_files(self, source: InputSource) -> tuple[list[Row], Iterator[int]]:
        """Return the files that differ from the log, sorted by path, and an iterator of unused file ids.

        The paths are collected to the driver, like the file listing for any scan.
        """
        location = locate_input(self.spark, source.data_dir, source.name)
        file_log = self._read(self._deliveries(), "files", _FILE_LOG_SCHEMA)
        latest_entries = last_per_key(file_log, ["origin"], ["logged_in"])
        joined = files.list_file_versions(self.spark, source.data_dir, location).join(
            latest_entries.withColumnRenamed("version", "known_version"),
            "origin",
            "full",
        )
        changes = joined.filter(
            ~F.col("version").eqNullSafe(F.col("known_version"))
        ).collect()
        max_file_id = (
            file_log.agg(F.max("file_id")).first()[0]
            if changes and self._deliveries()
            else 0
        )
        return sorted(changes, key=lambda change: change.origin), count(max_file_id + 1)

    def _without_known(self, rows: DataFrame, replaced_files: list[Row]) -> DataFrame:
        """Remove rows already ingested from `replaced_files`, using EXCEPT ALL semantics on fingerprints."""
        if not replaced_files:
            return rows
        origins = create_small_table(
            self.spark, "origin string", [(file.origin,) for file in replaced_files]
        )
        fingerprints = self._read(
            list({file.read_in for file in replaced_files}),
            "fingerprints",
            _FINGERPRINT_SCHEMA,
        )
        known_counts = (
            fingerprints.groupBy("origin", "fingerprint")
            .count()
            .join(origins, "origin", "left_semi")
        )
        known_counts = known_counts.groupBy("fingerprint").agg(
            F.sum("count").alias("known")
        )
        joined = lookup_join(rows, known_counts, ["fingerprint"], "left")
        extra_copy_indices = F.sequence(F.col("known") + 1, "copies")
        extra_copies = (
            joined.filter(F.col("known").isNotNull())
            .groupBy("fingerprint", "known")
            .agg(
                F.count("*").alias("copies"),
                F.max(F.struct(*rows.columns)).alias("row"),
            )
            .filter("copies > known")
            .select("row", F.explode(extra_copy_indices))
        )
        unmatched = joined.filter(F.col("known").isNull()).select(*rows.columns)
        return unmatched.union(extra_copies.select("row.*"))


def cut_evenly(rows: DataFrame, arrival: str, batches: int) -> DataFrame:
    """Add ``batch_no``, splitting rows by `arrival` into at most `batches` batches of similar size.

    Rows with the same `arrival` value are always assigned to the same batch.
    """
    is_timestamp = isinstance(rows.schema[arrival].dataType, TimestampNTZType)
    sort_key = epoch_micros(F.col(arrival)) if is_timestamp else F.col(arrival)
    probabilities = [i / batches for i in range(1, batches)]
    boundaries = (
        rows.agg(F.percentile_approx(sort_key, probabilities, 100)).first()[0] or []
    )
    boundaries_exceeded = (
        F.when(sort_key > boundary, 1).otherwise(0) for boundary in boundaries
    )
    return rows.withColumn("batch_no", sum(boundaries_exceeded, F.lit(0)))
