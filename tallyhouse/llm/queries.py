"""Jobs that run each corpus operator on the tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``embeddings``
(``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``). Each job reports on
every row, with digests in place of text; the underlying operator defines edge-case behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WHITESPACE_PATTERN, read_table
from tallyhouse.llm.fertility import QualityRules, evaluate_quality
from tallyhouse.llm.minhash import MinHashConfig, cluster_near_duplicates
from tallyhouse.llm.mixing import MixConfig, cycling_weights, plan_mix
from tallyhouse.llm.packing import (
    SEQUENCE_TOKENS,
    VOCABULARY,
    pack_pieces,
    tokenize_into_pieces,
)
from tallyhouse.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from tallyhouse.llm.sharding import HashRing, assign_shards
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.url_rules import apply_url_rules, create_rule_table
from tallyhouse.llm.vector_search import SearchConfig, top_inner_products
from tallyhouse.llm.vocabularies import Vocabulary, resolve_vocabulary_path
from tallyhouse.llm.warc import parse_page_id, read_archives, write_archives
from tallyhouse.operators.reshape import repartition_small_scan
from tallyhouse.scratch import new_scratch_path

__all__ = [
    "archive_pages",
    "document_quality",
    "near_duplicates",
    "nearest_vectors",
    "packed_sequences",
    "repeated_passages",
    "ring_shards",
    "secret_spans",
    "source_mix",
    "url_verdicts",
]

# Example rules, used when no rules file is provided.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def document_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document's quality from word, repetition and tokeniser fertility metrics."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return evaluate_quality(docs, QualityRules(tokenizer_dir=tokenizer_dir))


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, similarity: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents and mark the smallest id in each cluster as kept."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return cluster_near_duplicates(docs, MinHashConfig(shingle_words, similarity))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run an exact top-`k` inner product search for each id divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_inner_products(vectors, queries, SearchConfig(k))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_csv: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL.

    `rules_csv` is the path to a CSV with columns ``rule`` and ``verdict`` that replaces `URL_RULES`.
    """
    rules = (
        spark.read.csv(rules_csv, header=True)
        if rules_csv
        else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and count the words sampled per document."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycling_weights(1, 2, 3), MixConfig(seed=seed))
    sampled_counts = plan.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    report = plan.documents.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the rest."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    deduplicated = remove_repeated_passages(docs, window)
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and list each page's record.

    `archive_dir` must not already exist; it defaults to a path in the shared scratch space.
    A corrupt or truncated record fails the job.
    """
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = read_archives(spark, output_dir)
    fields, error = F.col("fields"), F.col("problem")
    failure = F.raise_error(F.concat_ws(" ", "file", F.lit("at"), "offset", error))
    record_id = F.when(error.isNull(), fields["warc-record-id"]).otherwise(failure)
    # Revisit records store no payload, so read its size and digest from the headers.
    is_revisit = fields["warc-type"] == "revisit"
    size = F.when(is_revisit, F.col("http_fields")["content-length"].cast("long"))
    digest = F.when(
        is_revisit, F.substring_index(fields["warc-payload-digest"], ":", -1)
    )
    return records.select(
        parse_page_id(record_id).alias("page_id"),
        size.otherwise(F.length("payload")).alias("payload_bytes"),
        digest.otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def ring_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one.

    ``law`` identifies that balance guarantee. The hash ring is keyed on the text, so identical
    texts share a shard unless it fills up. With bounded loads, a row's shard depends on the other
    rows, so ``grown_shard`` (the shard in a larger ring, determined by id alone) is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(docs, HashRing(shards), "text_hash", ["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document as comma-separated ``kind:start:end`` spans.

    Spans are sorted by start offset, then by rule order. Spans from the three base rules cover the
    whole match, so an assignment starts at its name; they are also counted by kind and hashed.
    """
    docs = read_table(spark, data_dir, "documents")
    rules = [rule._replace(whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]
    kinds, base_kinds = (
        [rule.kind for rule in rule_set] for rule_set in (rules, BASE_RULES)
    )
    kind = F.col("kind")
    label = F.concat_ws(":", kind, "start", "end").alias("label")
    span = F.struct("start", F.array_position(F.lit(kinds), kind), label)

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans)).label, ",")

    secrets_by_doc = (
        find_secrets(docs, rules)
        .groupBy("doc_id")
        .agg(
            *(F.count_if(kind == name).alias(f"n_{name}") for name in base_kinds),
            concat_labels(F.when(kind.isin(base_kinds), span)).alias("base_spans"),
            concat_labels(span).alias("spans"),
        )
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    report = doc_ids.join(secrets_by_doc, "doc_id", "left").fillna(0).fillna("")
    count_cols = (f"n_{name}" for name in base_kinds)
    return report.select(
        "doc_id", *count_cols, F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents' tokens into sequences, and list each piece's position and checksum."""
    vocabulary = Vocabulary(spark, resolve_vocabulary_path(VOCABULARY, tokenizer_dir))
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    pieces = tokenize_into_pieces(docs, vocabulary, sequence_tokens)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_tokens
    )
