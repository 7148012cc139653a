"""Read job input tables from a data folder.

A *data folder* is a store, or any folder that holds each table as Parquet, either in a `<table>`
subfolder or at `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from carelens.schemas import TableSpec
from carelens.sources.files import Location
from carelens.sources.table import read_table


def scan(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data folder with its declared schema, resolving columns by name."""
    return read_table(Location(spark, data_dir), spec)
