"""Projection and union helpers shared across jobs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which would rerun a parser
    for every reference to its result. Spark never pushes such a filter below a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
