"""Replay a stored input through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources import files
from tallyhouse.sources.arrivals import IngestionLog
from tallyhouse.sources.inputs import InputSource
from tallyhouse.sources.outputs import Outputs


def replay(
    source: InputSource,
    schema: str,
    arrival: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    outputs: Outputs,
) -> None:
    """Run the source's unprocessed rows through a streaming job, ordered by `arrival`.

    Batches are published one at a time to an ``inbox`` folder that the job reads as a file stream,
    and are removed from it once processed. The ingestion log and the stream's checkpoint are
    stored in `outputs`, so a rerun first completes any interrupted replay. Files left in the inbox
    after a successful replay can safely be expired.
    """
    spark = outputs.spark
    inbox = outputs.path("inbox")
    ingestion_log = IngestionLog(outputs)
    files.make_folder(spark, inbox)
    ingestion_log.receive_in_order(source, arrival)

    stream = spark.readStream.schema(schema).parquet(inbox, recursiveFileLookup=True)
    writer = build_writer(stream).trigger(availableNow=True)

    def process_inbox() -> None:
        writer.start(checkpointLocation=outputs.path("checkpoint")).awaitTermination()

    if files.list_names(spark, inbox):
        process_inbox()
    for batch_id, folder in ingestion_log.staged().items():
        files.publish(spark, folder, f"{inbox}/{batch_id}")
        process_inbox()
        ingestion_log.release(batch_id, f"{inbox}/{batch_id}")
