"""Telling apart the repeats of a row that occurs too often for one task. SQL functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from feedtide.llm.corpus import build_lookup_table
from feedtide.llm.prefix_sums import PrefixSums
from feedtide.session import materialize


def salt_hot_keys(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Set ``salt``: it counts the rows of each key in ``hot`` from 0, and is 0 in all other rows.

    ``hot`` has just the key column, which is never null. Repeats have nothing of their own to hash, and
    a random salt would lose or double rows when a task runs again. So the hot rows are stored with a
    number each, and are then counted in many tasks.
    """
    (key,) = hot.columns
    rows = rows.drop("salt")
    hot = build_lookup_table(hot, "hot-keys")
    numbers = {"_row": monotonically_increasing_id(), "_one": lit(1)}
    stored = materialize(
        rows.join(hot, key, "left_semi").withColumns(numbers), "hot-rows"
    )
    counted = (
        PrefixSums(stored, {"salt": "_one"}, order=["_row"], within=[key])
        .add_to(stored)
        .drop(*numbers)
    )
    return (
        rows.join(hot, key, "left_anti").withColumn("salt", lit(0)).unionByName(counted)
    )
