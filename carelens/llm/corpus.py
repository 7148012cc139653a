"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)

from carelens.sources.files import Location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

NUM_FOLDS = 5

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(Location(spark, f"{data_dir}/{table}.parquet").pattern)


def sanitize_text(col_name: str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def held_out() -> Column:
    """Check whether a document is in the 20% holdout split; null if `doc_id` is null."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
