"""Write named Parquet tables and CSV reports to a job's output folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import files


class Outputs:
    """Storage for a job's results. A rerun overwrites each named output and nothing else.

    If `folder` is omitted, results go to a new folder in the session's shared scratch space. If an
    output path contains files other than Spark output, the job fails rather than overwriting them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the folder path for the named output."""
        return f"{self.folder}/{name}"

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named Parquet table with `df` and return the table read from storage."""
        files.require_replaceable(self.spark, self.path(name))
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Write rows filtered from a large input, rebalancing to avoid one small file per split."""
        self.replace_table(name, df.hint("rebalance"))

    def replace_csv(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str],
        order: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite a CSV report. `headers` maps the columns to export to their display names.

        The report is a folder of standard UTF-8 CSV part files, each with a header; a small report
        has a single part. With `order`, rows are globally sorted across parts in file name order.
        """
        files.require_replaceable(self.spark, self.path(name))
        if order:
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        else:
            df = df.hint("rebalance")
        report_df = df.select(*headers).toDF(*headers.values())
        report_df.write.csv(
            self.path(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
