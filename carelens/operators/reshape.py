"""Compute per-column aggregates and unpivot them to one row per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    **aggregations: str,
) -> DataFrame:
    """Return one row of aggregates per group and column, with the column's name in `label_col`.

    Each aggregation is a SQL template with `{0}` as the column placeholder. Aggregating before
    unpivoting avoids multiplying the input rows by the number of columns.
    """

    def build_struct_sql(column: str) -> str:
        fields = ", ".join(
            f"'{name}', {template.format(column)}"
            for name, template in aggregations.items()
        )
        return f"named_struct('{label_col}', '{column}', {fields})"

    column_structs = expr(f"array({', '.join(map(build_struct_sql, columns))})").alias(
        "_columns"
    )
    return df.groupBy(*keys).agg(column_structs).select(*keys, inline("_columns"))
