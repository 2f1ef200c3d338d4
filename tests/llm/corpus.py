"""Small test corpora. All texts, insults, pages and addresses in these tests are synthetic."""

import random
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cellarscope.sources.files import materialize

DOCUMENT_SCHEMA = "doc_id long, text string"

WORDS = [
    "".join(parts)
    for parts in product("bdklmnrst", "aeiou", ["ra", "lo", "mi", "né", "ß"])
]

# Edge cases for splitting, case folding, normalisation and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   words \n\n  and lines\r\n",
    "It's 2024, isn't it?! We'll see... 'Twas 3.14; a,b.c:d",
    "ÉCOLE İstanbul ΟΔΟΣ ſtraße é ́x क़, ǅ.",
    "no break em 　 wide\u0085next \x1c\x1f\x00 ​﻿",
    "日本語のテキスト 🍺🍻 👨‍👩‍👧 ไทย",
    "<|endoftext|> a<|startoftext|>b. <|ENDOFTEXT|>",
    "é é  é   é x",
    "a" * 5001 + " " * 700 + "ab" * 3000,
]


def prose(seed: int, words: int) -> str:
    """Generate deterministic, punctuated text with the given number of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORDS) + rng.choice([""] * 8 + [",", "."]) for _ in range(words)
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a file-backed DataFrame so the rows are scanned like a real table."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
