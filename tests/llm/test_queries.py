import hashlib
import math
import zlib

import pytest
from pyspark import RDD, SparkContext

from tallyhouse.llm import queries
from tallyhouse.llm.definitions import get_definition_sql
from tests.compare import assert_matches_sql, collect_rows, run_checks_concurrently
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    replace_random_words,
    generate_text,
    table,
)

QUERIES_WITH_SQL = "archive_pages near_duplicates nearest_vectors repeated_passages url_verdicts".split()

# The credentials are fake test values.
TEXT_WITH_SECRETS = f"é token={'a' * 24} AKIA{'0' * 16} db://user:madeup@host"
TEXTS = [
    TEXT_WITH_SECRETS,
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(200, 1),
    replace_random_words(generate_text(200, 1), 2, 1),
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    vectors = [
        [0.5, -0.25],
        None,
        [None, 1.0],
        [math.nan, 0.0],
        [0.5, -0.25],
        [0.0, 0.0],
    ] * 4
    urls = [None, "http://A.example.org/es/x", "com/de/", "ftp://com/de/?q"]
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(n, text, None, None, None) for n, text in enumerate(TEXTS)],
        ),
        "embeddings": (
            EMBEDDING_SCHEMA,
            [(50 * n, vector) for n, vector in enumerate(vectors)],
        ),
        "pages": (
            PAGE_SCHEMA,
            [(n, urls[n % 4], text) for n, text in enumerate(TEXTS)],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def without_python_workers(monkeypatch):
    """Fail the test if Python functions or data are serialized for the executors."""

    def fail_on_call(*_, **__):
        raise AssertionError("Python would run on the executors")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", fail_on_call)
    monkeypatch.setattr(SparkContext, "_serialize_to_jvm", fail_on_call)
    monkeypatch.setattr(RDD, "__init__", fail_on_call)


@pytest.mark.parametrize("inputs", ["small_sample", "odd_corpus"])
@pytest.mark.parametrize("job", QUERIES_WITH_SQL)
def test_job_matches_sql_definition(spark, request, job, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(
        getattr(queries, job)(spark, data_dir), get_definition_sql(job), data_dir
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
        "pages": PAGE_SCHEMA,
    }.items():
        table(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_job(job):
        return getattr(queries, job)(spark, str(tmp_path)).collect()

    results = {
        job: future.result()
        for job, future in run_checks_concurrently(run_job, queries.__all__).items()
    }
    assert results == dict.fromkeys(queries.__all__, [])


def test_quality_is_reported_for_every_document(spark, odd_corpus):
    actual = collect_rows(queries.document_quality(spark, odd_corpus), "doc_id", "kept")
    assert actual == [
        (doc_id, doc_id >= len(TEXTS) - 2) for doc_id in range(len(TEXTS))
    ]


def test_null_text_is_packed_as_single_eos_token(spark, odd_corpus):
    packed_df = queries.packed_sequences(spark, odd_corpus).filter("doc_id = 1")
    actual = collect_rows(packed_df, "piece", "start", "length", "ids_crc32")
    assert actual == [(0, 0, 1, zlib.crc32(bytes(4)))]


def test_assignment_span_includes_key_but_detection_depends_on_value(spark, tmp_path):
    # The credentials are fake test values.
    cases = [
        ('😀 "Api_Key" : "abcdef"', (1, 0, 0), "assign:3:21"),
        ("password=abcde passwd:abcdef", (1, 0, 0), "assign:15:28"),
        ("token=token = abcdefgh", (0, 0, 0), ""),
        (
            f"{'0' * 23}apikey=AKIA{'B' * 16}",
            (1, 1, 1),
            "hex:0:24,assign:23:50,access:30:50",
        ),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, (text, *_) in enumerate(cases)]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


@pytest.mark.usefixtures("without_python_workers")
class TestJobsThatStayInTheJvm:
    def test_spans_are_sorted_by_start_then_rule(self, spark, odd_corpus):
        base_spans = "assign:2:32,hex:8:32,access:33:53"
        digests = [
            hashlib.sha256(spans.encode()).hexdigest() for spans in (base_spans, "")
        ]
        assert collect_rows(queries.secret_spans(spark, odd_corpus)) == [
            (0, 1, 1, 1, digests[0], f"{base_spans},url_password:64:70"),
            *((doc_id, 0, 0, 0, digests[1], "") for doc_id in range(1, len(TEXTS))),
        ]

    def test_ring_shards_reports_size_and_checksum_per_document(
        self, spark, odd_corpus
    ):
        sharded_df = queries.ring_shards(spark, odd_corpus, shards=3)
        encoded = enumerate((text or "").encode() for text in TEXTS)
        assert collect_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        ) == [
            (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded
        ]

    def test_source_mix_meets_target_for_every_source(self, spark, small_sample):
        mixed_df = queries.source_mix(spark, small_sample)
        totals = mixed_df.groupBy("source", "target").sum("taken", "size").collect()
        assert all(abs(taken - target) <= 0.5 for _, target, taken, _ in totals)
        assert sum(row.target for row in totals) == pytest.approx(
            sum(row[-1] for row in totals)
        )
        assert mixed_df.filter("taken > 3 * size").isEmpty()

    def test_url_rules_can_be_loaded_from_csv(self, spark, odd_corpus, tmp_path):
        (tmp_path / "rules.csv").write_text("rule,verdict\ncom,block\n,block\n")
        for rules_path, blocked_ids in [
            (None, [1, 3]),
            (str(tmp_path / "rules.csv"), [3]),
        ]:
            verdicts_df = queries.url_verdicts(spark, odd_corpus, rules_path)
            actual = collect_rows(
                verdicts_df.filter("page_id < 4 AND verdict = 'block'"), "page_id"
            )
            assert actual == list(zip(blocked_ids))
