"""Synthetic text and DataFrame generators for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelens.runtime import create_small_df

SYLLABLES = ("ba", "ne", "ki", "lo", "mu", "ra", "so", "te", "vi", "pu", "do", "ga")

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "_row",
        "_salt",
        "class_id",
        "component_id",
        "count",
        "digest",
        "features",
        "host",
        "kept",
    ),
    *(
        "key",
        "node",
        "place",
        "predicted",
        "record",
        "row",
        "row_key",
        "score",
        "size",
        "start",
    ),
    *("stretch", "target", "weight", "words", "odd. name"),
)


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    edited_words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited_words[position : position + num_deleted] = words(rng, num_inserted)
    return " ".join(edited_words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def create_texts_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame of IDs and texts, plus columns that conflict with internal names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, f"{id_col} long, text string")
    )
