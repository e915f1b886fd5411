"""Helpers for building small test corpora."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket column content count end group item kept label leaks length n_lines n_shingles offset predicted removed "
    "row score shard spans start text_hash verdict"
).split()


def create_corpus_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition document DataFrame with extra columns that must not affect any operator."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        ),
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, non-ASCII and very long texts; null, negative and duplicate IDs; a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n "),
        (9004, "Ünï\u00a0cödé 語言 \U0001f600 İß\x00end"),
        (9005, generate_text(-5, 60_000)),
        (None, generate_text(-6, 70)),
        (None, None),
        (-7, generate_text(-7, 3)),
        *[(9008, generate_text(-8, 80))] * 2,
        (9009, generate_text(-9, 50)),
        (9009, generate_text(-10, 60)),
    ]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def _make_word(word_id: int) -> str:
    return "".join(
        "ba ke li mo nu ra se ti vo zu".split()[int(digit)] for digit in str(word_id)
    )
