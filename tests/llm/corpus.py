"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame
from tests.compare import rows_of

_SYLLABLES = "ka lo mi ren tas vu por sin ed an ül ç".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a word sequence unique to the seed, with a stop word at regular intervals."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))
    return " ".join("the" if i % 7 == 3 else word for i, word in enumerate(words))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}x{mark}" if i in positions else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two joined  words\x1c\x85 ",
    "naïve 東京 😀‍😀 é \x00 � İ\r\nnext\r\nnext\r\n",
    "x" * 30_000,
    "again " * 3000,
    generate_text(-1, 20_000),
]


def documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None], *conflicting_columns: str
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and a null column for each of `conflicting_columns`."""
    return documents_from_rows(spark, list(enumerate(texts)), *conflicting_columns)


def documents_from_rows(
    spark: SparkSession, rows: Sequence[tuple], *conflicting_columns: str
) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string").withColumns(
        dict.fromkeys(conflicting_columns, F.lit(None).cast("date"))
    )


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            rows_of(df.select("doc_id", column)), key=lambda row: row["doc_id"]
        )
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in rows_of(df)), key=repr)


def random_strings(
    seed: int, fragments: Sequence[str], count: int, longest: int = 12
) -> list[str]:
    """Generate `count` strings, each concatenating up to `longest` randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]
