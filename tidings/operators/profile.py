"""Missing-value profiles and dropping incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def missing_value_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: ``column`` and ``missing``.

    ``missing`` counts rows where the column is null or -- for floating-point
    columns only -- NaN.  Strings such as ``'NaN'`` are values, not missing.
    All counts come from one aggregation pass (partial counts per task, merged
    after a single tiny exchange), then are unpivoted into rows.
    """
    counts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*counts)
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return wide.selectExpr(f"stack({len(df.schema.fields)}, {pairs}) as (column, missing)").select(
        F.col("column").cast("string"), F.col("missing").cast("bigint")
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null (nor floating-point NaN) in any column; empty strings stay."""
    return df.na.drop(how="any")


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``key``: a repeatable look at a table (a top-n
    merged from per-task top-n lists, never a full sort)."""
    return df.orderBy(key).limit(n)
