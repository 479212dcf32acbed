import base64
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.vocabularies import Vocabulary, resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

REFERENCE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\xa0\u2003\x85\x1c\0a1.<é中😀",
    "the",
    "'s",
    "<|endoftext|>",
]

edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request, spark):
    """Return a vocabulary and its reference library's function for encoding a full text."""
    path = resolve_vocabulary_path(request.param)
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return (
            Vocabulary(spark, path),
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        )
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=REFERENCE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary(spark, path), encoding.encode_ordinary


def encode(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts], pa.utf8())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None)
@given(texts=edge_case_texts)
def test_encoding_distinct_words_matches_full_text_encoding(encoders, texts):
    vocabulary, reference_encode = encoders
    assert encode(vocabulary, texts) == [reference_encode(text) for text in texts]


def test_edge_case_and_long_texts_match_reference_tokenizer(encoders):
    vocabulary, reference_encode = encoders
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 1),
        "a" + " \n" * 700 + "b",
        "\n" * 1025 + "c",
    ]
    assert encode(vocabulary, texts) == [reference_encode(text or "") for text in texts]
    assert encode(vocabulary, [None, ""]) == [[], []]


def test_long_whitespace_run_does_not_overflow_pre_tokenizer(encoders):
    vocabulary, reference_encode = encoders
    assert encode(vocabulary, [" " * 2_000_000 + "end"])[0][-1:] == reference_encode(
        " end"
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, resolve_vocabulary_path("word_bpe_49k.json"))
