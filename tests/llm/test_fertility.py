import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.fertility import (
    QualityThresholds,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    table,
    split_on_whitespace,
)

RUSSIAN_TEXT = """
    Рано утром мы вышли из дома и пошли через поле к старому мосту. Над рекой ещё стоял туман,
    а в деревне уже начинали работать люди. Мой брат нёс корзину с хлебом, я держал карту, которую
    нам дал учитель. К полудню стало жарко, поэтому мы остановились в лесу, выпили холодной воды
    и долго говорили о том, какой город увидим завтра вечером."""


def compute_expected_counts(text):
    words = split_on_whitespace(text)
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start in range(len(words))
        for offset in range(3)
        if trigram_counts[tuple(words[start : start + 3])] > 1
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_implementation(spark):
    half_repeated = " ".join([*map(str, range(25)), *["a"] * 25])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(49, 1),
        generate_text(50, 1),
        half_repeated,
        generate_text(400_000, 2),
        "a b c",
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    count_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(quality_df, "doc_id", *count_cols) == expected
    assert quality_df.columns[:8] == ["doc_id", *count_cols, "kept"]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_token_metrics_match_reference_tokenizers(spark):
    text = f"{generate_text(80, 3)}\nrare 𐍈 signs ꙮ"
    ids = (
        Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
        .encode(text)
        .ids
    )
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    sp = sentencepiece.SentencePieceProcessor(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    fallback_chars = [
        char for char in text if not char.isspace() and sp.is_byte(sp.encode(char)[-1])
    ]
    rules = QualityRules(vocabulary="byte_bpe_50k.json")
    row = evaluate_quality(documents(spark, [text]), rules).first()
    assert fallback_chars and row.fallback_share == len(fallback_chars) / len(text)
    assert (row.n_tokens, row.chars_per_token) == (len(ids), len(text) / len(ids))
    assert row.token_entropy == pytest.approx(entropy)
    equal_pairs = sum(a == b for a in ids for b in ids)
    assert row.collision_entropy == pytest.approx(
        -math.log2(equal_pairs / len(ids) ** 2)
    )


def test_each_threshold_rejects_with_expected_reason(spark):
    # The low-quality texts are synthetic test data.
    rng = random.Random(4)
    noise = " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(80))
    long_words = "international responsibility understanding communication administration".split()
    reasons = {
        generate_text(200, 4): None,
        RUSSIAN_TEXT: None,
        noise: "short_tokens",
        " | ".join(generate_text(3, seed) for seed in range(150)): "dominant_token",
        " ".join(
            rng.choices([*long_words, *map(str.title, long_words)], k=60)
        ): "long_tokens",
        f"{generate_text(200, 4)} {'ŉ' * 160}": "byte_fallback",
        " ".join(
            rng.choices("buy cheap now best deal here sale click".split(), k=60)
        ): ("low_entropy"),
    }
    rows = [(doc_id, text, "fr") for doc_id, text in enumerate(reasons)]
    quality_df = evaluate_quality(
        table(spark, "doc_id bigint, text string, lang string", rows)
    )
    expected = [
        (doc_id, reason is None, reason)
        for doc_id, reason in enumerate(reasons.values())
    ]
    assert collect_rows(quality_df, "doc_id", "kept", "reason") == expected


def test_threshold_precedence_is_language_then_script_then_default(spark):
    thresholds = {
        "latin/en": QualityThresholds(99),
        "latin": QualityThresholds(1),
        "other": QualityThresholds(1, min_entropy=99),
    }
    text = generate_text(90, 5)
    rows = [(0, text, "en"), (1, text, "xx"), (2, text, None), (3, RUSSIAN_TEXT, "en")]
    docs = table(spark, "doc_id bigint, text string, lang string", rows)
    quality_df = evaluate_quality(docs, QualityRules(bands=thresholds))
    assert collect_rows(quality_df, "doc_id", "script", "reason") == [
        (0, "latin", "short_tokens"),
        (1, "latin", None),
        (2, "latin", None),
        (3, "cyrillic", "low_entropy"),
    ]


def test_filter_preserves_all_columns_with_null_and_duplicate_ids(spark):
    valid_text = generate_text(90, 6)
    docs = make_documents_df(
        spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)]
    )
    assert collect_rows(filter_by_quality(docs)) == collect_rows(
        docs.filter("text IS NOT NULL")
    )
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = documents(spark, [""]).withColumn(
        "text", F.unhex(F.lit("61FF2062")).cast("string")
    )
    assert collect_rows(evaluate_quality(invalid_df), "n_words", "word_chars") == [
        (2, 3)
    ]


def test_keeps_documents_labelled_good_and_rejects_most_labelled_bad(
    spark, medium_sample
):
    quality_df = evaluate_quality(
        spark.read.parquet(f"{medium_sample}/documents.parquet")
    )
    labelled_df = quality_df.join(
        spark.read.parquet(f"{medium_sample}/labels.parquet"), "doc_id"
    )
    outcomes = Counter(collect_rows(labelled_df, "quality", "base_failed", "kept"))
    assert outcomes[1, False, True] > 100 and outcomes[1, False, False] == 0
    assert outcomes[0, False, False] > 0
    assert (
        outcomes[0, False, True]
        < (outcomes[0, True, False] + outcomes[0, False, False]) / 2
    )
