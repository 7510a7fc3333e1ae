"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words \x1c here\x85",
    "ÉCOLE école 😀 漢字 \x00 á",
    "line\nline\n\n \nline\r\nline",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return make_dataframe(
        spark, "doc_id bigint, text string, source string", rows_with_source
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some whose names are likely to collide or need quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("row", "a.b", "count", *names)}
    )
