"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta nu ri po ha".split(),
    "bb": "sch ung ver ein ü tz er gen".split(),
    "cc": "é ou eau que ment è ç ai".split(),
}

# Null, empty, blank, unusual whitespace, no letters, non-Latin scripts, control characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A\u00a0B\u2003C \x1c",
    "12 34 !?",
    "漢字 😀 İß\x00 \ufeff",
    "x" * 70_000,
]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a corpus DataFrame from rows of (doc_id, text, ...). It has three partitions in the test session."""
    return spark.createDataFrame(
        list(rows),
        ", ".join(filter(None, ["doc_id bigint, text string", extra_columns_ddl])),
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
