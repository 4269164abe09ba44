"""Helpers for passing input columns through joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Pack each row into a `row` struct, so the added `columns` can't collide with its fields."""
    aliased_cols = [
        (col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()
    ]
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct created by `pack_rows`, adding or replacing the given `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(quote_column_name(name), column)
    return rows.select(row.alias("row")).select("row.*")


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so Spark doesn't parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
