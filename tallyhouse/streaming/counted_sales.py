"""Indexed store of the sales a stream has counted, for finding duplicates without a full scan.

Tills number their rows, so sales are clustered into files by bar and block of row indexes, and an
index maps each block to its files. A lookup reads only the files for the requested blocks,
regardless of the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.batch_tables import AppendTable
from tallyhouse.sources.outputs import Outputs

_BLOCK_BITS = 6
_BLOCK_KEY = ["bar_id", "block"]


def _with_block(sales: DataFrame) -> DataFrame:
    return sales.withColumn("block", F.shiftright("source_row", _BLOCK_BITS))


class CountedSalesStore:
    """Manages the ``counted_sales`` table and its index, ``counted_blocks``."""

    def __init__(self, outputs: Outputs) -> None:
        self.entries = AppendTable(
            outputs.spark,
            outputs.path("counted_sales"),
            """bar_id bigint, source_row bigint, received_at timestamp_ntz, sale_date date,
            glass_name string, weight int""",
        )
        self.index = AppendTable(
            outputs.spark,
            outputs.path("counted_blocks"),
            "bar_id bigint, block bigint, file string",
        )

    def append(self, batch_id: int, entries: DataFrame) -> DataFrame:
        """Write and return a batch's entries. Call `index_batch` to make them visible to lookups."""
        self.entries.append(
            batch_id, _with_block(entries).hint("rebalance", *_BLOCK_KEY)
        )
        return self.entries.read_batches([batch_id])

    def index_batch(self, batch_id: int) -> None:
        """Record which files contain each block of a stored batch."""
        relative_path = F.substring_index("_metadata.file_path", "/", -2).alias("file")
        batch_entries = self.entries.read_batches([batch_id]).select(
            "bar_id", "source_row", relative_path
        )
        self.index.append(
            batch_id, _with_block(batch_entries).select(*_BLOCK_KEY, "file").distinct()
        )

    def near(self, sales: DataFrame, before: int) -> DataFrame:
        """Return the entries from earlier batches that share a block with any row in `sales`."""
        if not self.index.batches(before):
            return self.entries.read_paths([])
        blocks = _with_block(sales).select(*_BLOCK_KEY).distinct()
        block_files = checkpoint(self.index.read(before).join(blocks, _BLOCK_KEY))
        file_names = block_files.select("file").distinct().collect()
        candidates = self.entries.read_paths(
            [f"{self.entries.folder}/{name}" for (name,) in file_names]
        )
        return lookup_join(
            _with_block(candidates), block_files[_BLOCK_KEY], _BLOCK_KEY, "left_semi"
        ).drop("block")
