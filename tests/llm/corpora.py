"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    _bits _salt _slice _word arc block count digest end group host kept key kind length measures
    n_words names offset piece position rank row rule score shard size slot spans start tile
""".split()

_VOCABULARY = """
    about above across after again against almost along already always among animal answer around
    autumn because before began behind below better between bridge bright brought building busy
    carried certain change children city clear cloud coast cold common country course covered
    dance deep different distance during early earth enough evening family farmer field follow
    forest found friend garden gentle great green ground group happy harbour heard heavy hill
    house idea island journey kitchen known large later learn letter light listen little market
    matter meadow minute moment morning mother mountain music narrow never night north number
    ocean often open other paper people perhaps picture place plain question quick quiet rain
    reached river road round school season second several short simple slow small snow sound
    south spring station still stone story street strong summer table teacher thought through
    together toward travel tree under until valley village voice walked warm water weather while
    window winter without wooden world write yellow young
""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a seeded random sequence of common English words."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "  Ünï çödé\u00a0joined 😀 中文\r\n\x00 \x1c end ",
    "again " * 300,
    "again " * 70,
    "same line\nsame line\n \n \nother #*$%&|<> line\nsame line",
    "x" * 30_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows, spread over three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create single-source documents from (doc_id, text) pairs, with conflicting columns added."""
    full_rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    ]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, full_rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS` to expose name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("junk")))
