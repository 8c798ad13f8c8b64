"""Union and aggregate DataFrames with different schemas."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from feedtide.functions import exprs


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key, defaulting to 0. Uses a union and one shuffle instead of outer joins."""
    combined = union_by_name(*dfs)
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in combined.columns
        if name != key
    ]
    return combined.groupBy(key).agg(*exprs(*sum_exprs))
