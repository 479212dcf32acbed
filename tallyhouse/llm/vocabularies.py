"""Load pretrained tokeniser vocabularies, broadcast them to executors and encode batches of text."""

from __future__ import annotations

import base64
import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from tallyhouse.llm.words import lengths_to_offsets, unflatten_bytes, flatten_bytes

TOKEN_TYPE = np.dtype("<u4")

# Pre-tokenisation pattern for byte-level BPE. Whitespace is consumed 512 characters at a time,
# because a very long run would otherwise overflow the regex engine's stack.
BYTE_BPE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|\s(?:\s{512})*\s{0,511}(?!\S)|\s"
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def load_known_characters(path: str) -> list[int]:
    """Return the code points that have a token in a SentencePiece model; others use byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return [ord(piece) for piece in pieces if len(piece) == 1]


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``.tiktoken`` rank file or a tokenizers ``.json`` file.

    The vocabulary is broadcast, so only the driver needs the file. Token ids match those produced
    by the file's original library when it adds no special tokens.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        reader = _read_json if path.endswith(".json") else _read_ranks
        ranks, special_tokens = reader(Path(path).read_bytes())
        self._shared = spark.sparkContext.broadcast(
            {"ranks": ranks, "specials": special_tokens}
        )
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(text.encode()[0] for text in special_tokens),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into a flat array of token ids and per-text offsets.

        Null texts produce no tokens. No token crosses the boundary before a word's leading space,
        so texts are split there and each distinct word is encoded only once.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_TYPE.itemsize
        )
        return ids.view(TOKEN_TYPE), token_offsets

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that are followed by a word in the same text."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_start[offsets - 1] = False
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each run of words in one call, then recover word boundaries from token byte lengths."""
        encoding, token_sizes = self._encoding()
        data, offsets = flatten_bytes(words)
        run_offsets = [0, *offsets[~self._word_starts(data, offsets)[offsets]]]
        runs = (
            data[start:end].tobytes().decode() for start, end in pairwise(run_offsets)
        )
        ids = np.concatenate(
            [encoding.encode_to_numpy(run, allowed_special="all") for run in runs]
        )
        token_offsets = np.searchsorted(lengths_to_offsets(token_sizes[ids]), offsets)
        return unflatten_bytes(
            ids.astype(TOKEN_TYPE).view(np.uint8), token_offsets * TOKEN_TYPE.itemsize
        )

    def _encoding(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """Return the tiktoken encoding and the byte length of each token.

        Both are cached on the broadcast value, which workers reuse across tasks.
        """
        broadcast_value = self._shared.value
        if "built" not in broadcast_value:
            ranks = broadcast_value["ranks"]
            special_tokens = broadcast_value["specials"]
            encoding = tiktoken.Encoding(
                "shared",
                pat_str=BYTE_BPE_SPLIT,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
            token_sizes = np.zeros(encoding.n_vocab, np.int64)
            ids = [*ranks.values(), *special_tokens.values()]
            token_sizes[ids] = [
                len(token) for token in encoding.decode_tokens_bytes(ids)
            ]
            broadcast_value["built"] = encoding, token_sizes
        return broadcast_value["built"]


def _read_ranks(file: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    entries = map(bytes.split, file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}, {}


def _read_json(file: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Parse a tokenizers JSON file. Token ids serve as ranks because they follow the merge order."""
    spec = json.loads(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be read"
        )
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    # The file stores printable non-space bytes as is and maps the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = (
        entry for entry in model["vocab"].items() if entry[0] not in special_tokens
    )
    return {
        text.translate(byte_decoder).encode("latin-1"): rank for text, rank in tokens
    }, special_tokens
