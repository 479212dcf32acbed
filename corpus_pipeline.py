"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return `DOCUMENT_COLUMNS` and drop any other input columns, regardless of their names.
Empty input produces empty output.

Up to the mixing stage, ``doc_id`` is treated as a unique key: stages that join on it drop rows
with a null id and keep the greatest row per id. Mixing repeats documents intentionally, so
packing does not deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.llm.corpus import join_sparse, deduplicate_by_id, read_table
from tallyhouse.llm.fertility import filter_by_quality
from tallyhouse.llm.minhash import cluster_near_duplicates
from tallyhouse.llm.mixing import cycling_weights, build_mixed_documents, plan_mix
from tallyhouse.llm.packing import VOCABULARY, pack_pieces, tokenize_into_pieces
from tallyhouse.llm.secret_scan import find_secrets, mask_secrets
from tallyhouse.llm.vocabularies import Vocabulary, resolve_vocabulary_path
from tallyhouse.operators.reshape import repartition_small_scan
from tallyhouse.scratch import checkpoint
from tallyhouse.sources import files
from tallyhouse.sources.outputs import Outputs

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside the tokeniser fertility thresholds."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Null and blank texts are never treated as duplicates and are kept.
    """
    docs = _deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return join_sparse(docs, checkpoint(duplicates), "left_anti")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Other texts, including nulls, are unchanged."""
    docs = _deduplicate_by_id(docs)
    return _recompute_n_chars(mask_secrets(docs, find_secrets(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same word count, with source weights cycling through 1, 2, 3.

    A document appears up to three times under its original id, and is cut wherever an unsampled
    block starts or ends within it. Documents with no words are never sampled.
    """
    docs = _deduplicate_by_id(docs)
    return _recompute_n_chars(
        build_mixed_documents(docs, plan_mix(docs, cycling_weights(1, 2, 3)))
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its pieces into sequences of at most 2,048 tokens.

    Null text is treated as empty. Use `packing.build_sequences` to concatenate the pieces' ``ids``
    into full sequences.
    """
    pieces = tokenize_into_pieces(
        docs, Vocabulary(spark, resolve_vocabulary_path(VOCABULARY))
    )
    return pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_sources),
    ("packing", pack_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_after: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output is written to a Parquet table named after the stage, in `output_dir` or the
    shared scratch space, and read back by the next stage. To resume an earlier run, pass the name
    of a completed stage as `resume_after`.
    """
    outputs = Outputs(spark, output_dir)
    stages = STAGES
    if resume_after is None:
        docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    elif files.is_write_complete(spark, outputs.path(resume_after)):
        docs = spark.read.parquet(outputs.path(resume_after))
        stages = STAGES[list(dict(STAGES)).index(resume_after) + 1 :]
    else:
        raise ValueError(f"{outputs.folder} holds no finished stage {resume_after}")
    for name, stage in stages:
        docs = outputs.replace_table(name, stage(spark, docs, sf_dir))
    return docs


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main(jobs={"run": run})
