"""Table profiling operators: completeness, exact repeats, value counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that one task groups at a time, and the most parts that Spark writes without holding rows in memory.
PART_ROWS, MOST_PARTS = 500_000, 200


def in_parts(df: DataFrame, *by: str) -> DataFrame:
    """The same rows dealt into small parts, rows equal in ``by`` (all columns by default) together; small tables stay as they are.

    One file split can hold many millions of rows, and grouping them would fill a task's memory.
    """
    parts = min(MOST_PARTS, df.count() // PART_ROWS + 1)
    return df.repartition(parts, *[F.col(f"`{c}`") for c in by or df.columns]) if parts > 1 else df


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank strings and distinct non-NULL values per column.

    One pass over the table's parts computes every column's counts in a single
    aggregation (Spark plans the distinct counts with one Expand and a
    two-level aggregate); the one-row result is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"_bl{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_bl{i}"))
        aggs.append(F.countDistinct(c).alias(f"_dv{i}"))
    wide = in_parts(df).agg(*aggs)
    per_column = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_bl{i}").alias("blanks"),
            F.col(f"_dv{i}").alias("distinct_values"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    long = wide.select("_rows", F.explode(F.array(*per_column)).alias("p"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "p.column_name",
        F.col("_rows").alias("rows"),
        "p.nulls",
        "p.blanks",
        "p.distinct_values",
    )


def repeat_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated groups of a table.

    Grouping by every column treats NULL as equal to NULL; equal rows
    meet in one part, so no second shuffle follows.
    """
    groups = in_parts(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups",
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
