"""Append-only Parquet storage with exactly-once batch loads.

Each batch is a single Spark write to a new folder and is committed only once Spark writes its
_SUCCESS marker. Nothing is overwritten: a failed load leaves the table unchanged, a replayed batch
is ignored, and the table can be read as it was before any given batch.

Batch IDs are increasing integers. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import empty_table
from tallyhouse.sources import files

_BATCH_DIR_PATTERN = re.compile(r"batch_(-?\d+)_level_(\d+)_[0-9a-f]+\Z")

# Compaction fan-in: `MergeTable` compacts this many folders of one level into one at the next.
FOLDERS_PER_LEVEL = 8


class BatchTable:
    """Base class for tables stored as a folder of committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self._empty = empty_table(spark, schema)
        self._complete: set[str] = set()

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Map committed batch IDs to folders, oldest first, limited to IDs below any `before`."""
        matches = map(
            _BATCH_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        attempts = sorted((int(m[1]), f"{self.folder}/{m[0]}") for m in matches if m)
        return {
            batch_id: folder
            for batch_id, folder in attempts
            if (before is None or batch_id < before) and self._is_complete(folder)
        }

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no batches."""
        return max(self.batches(), default=None)

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given folders or files using the table's schema."""
        if not paths:
            return self._empty
        return self.spark.read.schema(self._empty.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _is_complete(self, folder: str) -> bool:
        if folder not in self._complete and files.is_write_complete(self.spark, folder):
            self._complete.add(folder)
        return folder in self._complete

    def _is_loaded(self, batch_id: int) -> bool:
        loaded = self.batches()
        if batch_id not in loaded and batch_id < max(loaded, default=batch_id):
            raise ValueError(
                f"batch {batch_id} is older than batch {max(loaded)} of {self.folder}"
            )
        return batch_id in loaded

    def _commit(self, batch_id: int, rows: DataFrame, level: int = 0) -> None:
        attempt_dir = (
            f"{self.folder}/batch_{batch_id}_level_{level}_{uuid.uuid4().hex[:12]}"
        )
        rows.to(self._empty.schema).write.parquet(attempt_dir)
        if not self._is_complete(attempt_dir):
            raise RuntimeError(
                "batch tables need an output committer that writes _SUCCESS files"
            )


class AppendTable(BatchTable):
    """A table where each batch appends rows."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch idempotently. Columns are matched by name; missing ones are null."""
        if not self._is_loaded(batch_id):
            self._commit(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ID `before`."""
        return self.read_paths(self.batches(before).values())

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows appended by the given committed batches."""
        batch_dirs = self.batches()
        return self.read_paths([batch_dirs[batch_id] for batch_id in batch_ids])


class MergeTable(BatchTable):
    """A keyed merge-on-read table whose write cost scales with the batch, not the table.

    `combine` reduces rows with the table's schema to one per key and must give the same result
    however the rows are grouped. Each batch stores its reduced rows, and reads combine them.
    Every `FOLDERS_PER_LEVEL`-th batch also compacts the preceding ones (tiered compaction), so
    both read and write amplification grow only logarithmically with the number of batches.

    Keys are never removed: use a tombstone column to mark deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder, schema)
        self.combine = combine

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Merge a batch idempotently. Columns are matched by name; missing ones are null."""
        if self._is_loaded(batch_id):
            return
        active, level = self._live(), 0
        while list(active.values()).count(level) >= FOLDERS_PER_LEVEL - 1:
            level += 1
        to_compact = self.read_paths(
            [folder for folder in active if active[folder] < level]
        )
        self._commit(
            batch_id, self.combine(to_compact.union(rows.to(self._empty.schema))), level
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally prior to batch ID `before`. Key filters are pushed down."""
        active = self._live(before)
        df = self.read_paths(active)
        return self.combine(df).select(*df.columns) if len(active) > 1 else df

    def superseded_folders(self) -> list[str]:
        """List folders that a retention job can delete, even if the last batch is replayed."""
        retained = self._live() | self._live(self.last_batch())
        return [folder for folder in self.batches().values() if folder not in retained]

    def _live(self, before: int | None = None) -> dict[str, int]:
        """Map each folder not yet compacted into a later, higher-level folder to its level."""
        active: dict[str, int] = {}
        for folder in self.batches(before).values():
            level = int(_BATCH_DIR_PATTERN.search(folder)[2])
            active = {p: active[p] for p in active if active[p] >= level} | {
                folder: level
            }
        return active
