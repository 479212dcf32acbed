from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.packing import VOCABULARY
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.compare import collect_rows, read_parquet_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents_df,
    generate_text,
    table,
    split_on_whitespace,
)

# The password is a fake test value.
TEXT_WITH_SECRET = (
    f"{generate_text(150, 1)} password=madeupvalue {generate_text(150, 2)}"
)
CLEAN_TEXTS = [generate_text(100 + 70 * seed, 10 + seed) for seed in range(30)]
TEXTS = [
    TEXT_WITH_SECRET,
    *CLEAN_TEXTS,
    CLEAN_TEXTS[0],
    replace_random_words(CLEAN_TEXTS[9], 3, 1),
    TEXT_WITH_SECRET,
    *EDGE_CASE_TEXTS,
]


def test_stage_outputs_propagate_to_packed_tokens(spark, tmp_path, out):
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(TEXTS)
    ]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(out))

    assert read_parquet_rows(out / "quality_rules") == rows[: -len(EDGE_CASE_TEXTS)]
    assert read_parquet_rows(out / "near_dedup") == rows[:31]
    masked = TEXT_WITH_SECRET.replace("madeupvalue", "<SECRET>")
    assert read_parquet_rows(out / "secret_scan") == [
        (0, masked, "en", "a", len(masked)),
        *rows[1:31],
    ]

    mixed_rows = read_parquet_rows(out / "source_mix")
    words_per_source = Counter()
    for _, text, _, source, n_chars in mixed_rows:
        words_per_source[source] += len(split_on_whitespace(text))
        assert n_chars == len(text)
    total_words = sum(len(split_on_whitespace(text)) for text in TEXTS[:31])
    assert words_per_source == {
        "a": round(total_words / 3),
        "b": round(2 * total_words / 3),
    }

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY))
    expected = Counter(
        (row[0], token)
        for row in mixed_rows
        for token in [*tokenizer.encode(row[1]).ids, 0]
    )
    pieces = collect_rows(packed_df, "doc_id", "ids")
    assert (
        Counter(
            (doc_id, token)
            for doc_id, ids in pieces
            for token in np.frombuffer(ids, "<u4")
        )
        == expected
    )

    mixed_files = set((out / "source_mix").iterdir())
    resumed_df = corpus_pipeline.run(
        spark, str(tmp_path), str(out), resume_after="source_mix"
    )
    assert collect_rows(resumed_df, "doc_id", "ids") == pieces
    assert set((out / "source_mix").iterdir()) == mixed_files


def test_cannot_resume_after_incomplete_stage(spark, tmp_path, out):
    with pytest.raises(ValueError, match="no finished stage near_dedup"):
        corpus_pipeline.run(spark, str(tmp_path), str(out), resume_after="near_dedup")


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1, 1]),
        ("near_dedup", [1, 2, 3]),
        ("secret_scan", [1, 2, 3]),
        ("source_mix", [1]),
        ("packing", [None, 1, 1, 2, 3]),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (2, None),
        (3, ""),
    ]
    docs = make_documents_df(spark, rows).replace({"en": None, "web": None})
    result_df = stage(spark, docs, str(tmp_path))
    assert collect_rows(result_df, "doc_id") == list(zip(ids))
    assert (
        name == "packing"
        or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert stage(spark, make_documents_df(spark, []), str(tmp_path)).collect() == []
