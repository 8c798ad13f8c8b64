"""Shared helpers for corpus operators: document keys, lookup joins and collision-free column handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from feedtide.session import materialize_with_metrics

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 32 << 20


def doc_key(docs: DataFrame) -> Column:
    """Build a document's join key from its ID and text hash, so joins work even with null or non-unique IDs.

    Duplicate rows share a key. Identical texts with different IDs don't, so they cannot create a hot key.
    """
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is referenced repeatedly or in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def build_lookup_table(df: DataFrame, label: str, row_bytes: str = "64") -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if its size is at most `MAX_BROADCAST_BYTES`.

    ``row_bytes`` is a SQL expression for the size of a row. Larger tables use a shuffle join. Because they
    are read directly from files, adaptive query execution can still split skewed partitions on the other side.
    """
    lookup_df, metrics = materialize_with_metrics(
        df, label, f"coalesce(sum({row_bytes}), 0) AS bytes"
    )
    return (
        broadcast(lookup_df) if metrics["bytes"] <= MAX_BROADCAST_BYTES else lookup_df
    )


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Select ``working_cols``, followed by the columns of ``df`` under positional aliases to avoid name collisions."""
    stashed_cols = (
        col("`" + name.replace("`", "``") + "`").alias(f"given_{i}")
        for i, name in enumerate(df.columns)
    )
    return df.select(
        *(column.alias(name) for name, column in working_cols.items()), *stashed_cols
    )


def restore_columns(
    df: DataFrame, columns: Sequence[str], added_cols: Sequence[str]
) -> DataFrame:
    """Reverse `stash_columns` and keep ``added_cols``, which replace any original columns of the same name."""
    restored_cols = (
        col(f"given_{i}").alias(name)
        for i, name in enumerate(columns)
        if name.lower() not in added_cols
    )
    return df.select(*restored_cols, *added_cols)
