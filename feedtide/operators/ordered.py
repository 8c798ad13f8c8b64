"""Order-dependent operations that stay distributed under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from feedtide.functions import exprs, over
from feedtide.session import materialize, get_shuffle_partitions

# Maximum number of rows from one group to sort in a single task.
MAX_GROUP_ROWS = 250_000

_SKEW_BUCKETS = 4096


def has_hot_key(
    frame: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return whether any hash bucket of ``keys`` exceeds the average size by more than ``max_group_rows``.

    The number of buckets is fixed, so this skew check shuffles very little data.
    """
    bucket_counts = frame.groupBy(
        *exprs(f"pmod(xxhash64({', '.join(keys)}), {_SKEW_BUCKETS})")
    ).count()
    return bool(
        bucket_counts.selectExpr(
            f"max(count) - sum(count) / {_SKEW_BUCKETS} > {max_group_rows}"
        ).first()[0]
    )


def group_by_text(frame: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a leading hash to speed up sort-based aggregation of structs or strings.

    Sorting is fast when rows differ in their first eight bytes. Channels and links share prefixes, but
    their hashes do not. The result includes the hash as an extra column.
    """
    return frame.groupBy(*exprs(f"xxhash64({', '.join(keys)}) AS _hash", *keys))


def with_preceding(
    frame: DataFrame,
    name: str,
    combine: str,
    value: str,
    *,
    keys: Sequence[str],
    position: str,
    block_span: int | None,
) -> DataFrame:
    """Add column ``name`` with the max, min or sum of ``value`` over the key's rows at lower positions.

    This is a two-level prefix scan. Each key's rows are split into blocks of ``block_span`` positions.
    A window over the block aggregates gives each block a seed row summarizing all earlier blocks, then
    each block is scanned independently. Rows with the same position fall in the same block, so
    pre-aggregate them. If `has_hot_key` finds no skew, pass ``block_span=None`` to use a single window.
    """
    preceding_bounds = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    if block_span is None:
        return frame.selectExpr(
            "*",
            f"{combine}({value}) {over(keys, position, f'RANGE {preceding_bounds}')} AS {name}",
        )
    block_keys = [*keys, "_block"]
    block_rows = frame.selectExpr(
        "*",
        f"{value} AS _value",
        f"{position} AS _position",
        f"{position} div {block_span} AS _block",
    )
    seed_rows = (
        block_rows.groupBy(*block_keys)
        .agg(*exprs(f"{combine}(_value) AS _value"))
        .selectExpr(
            *block_keys,
            f"{combine}(_value) {over(keys, '_block', f'ROWS {preceding_bounds}')} AS _value",
        )
        .filter("_value IS NOT NULL")
    )
    block_window = over(
        block_keys, "_position NULLS FIRST", f"RANGE {preceding_bounds}"
    )
    return (
        block_rows.unionByName(seed_rows, allowMissingColumns=True)
        .selectExpr("*", f"{combine}(_value) {block_window} AS {name}")
        .filter("_position IS NOT NULL")
        .drop("_value", "_position", "_block")
    )


def number_rows(
    frame: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group of non-null ``keys``.

    ``order`` lists ascending sort expressions and should tie only for identical rows. Group sizes are
    checked first, unless a known ``row_count`` is within ``max_group_rows``. Uses a window function if
    every group fits in one task, and a range-partitioned sort otherwise.
    """
    largest_group_size = row_count
    if largest_group_size is None or largest_group_size > max_group_rows:
        largest_group_size = (
            frame.groupBy(*keys)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
    if largest_group_size > max_group_rows:
        return _number_across_tasks(frame, name, keys, order)
    return frame.selectExpr(
        "*", f"CAST(row_number() {over(keys, ', '.join(order))} AS BIGINT) AS {name}"
    )


def _number_across_tasks(
    frame: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number rows within sorted range partitions, then offset by the group's row count in earlier partitions."""
    # Use the source partition as the final sort key so even identical rows can be split across partitions.
    sort_columns = exprs(*keys, *order, "_source")
    sorted_rows = materialize(
        frame.selectExpr("*", "spark_partition_id() AS _source")
        .repartitionByRange(get_shuffle_partitions(frame.sparkSession), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        "sorted-ranges",
    )
    preceding_count_expr = f"sum(_rows) {over(keys, '_range')} - _rows"
    offsets = (
        sorted_rows.groupBy(*keys, "_range")
        .agg(*exprs("count(*) AS _rows", "min(_serial) AS _first"))
        .selectExpr(*keys, "_range", f"{preceding_count_expr} - _first + 1 AS _shift")
    )
    return sorted_rows.join(offsets, [*keys, "_range"]).selectExpr(
        *frame.columns, f"_serial + _shift AS {name}"
    )


def sessionize_intervals(
    frame: DataFrame, *, keys: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Assign each key's intervals to sessions identified by ``run_start``, splitting on gaps over ``max_gap``.

    One task processes all of a key's intervals, so the row count should be bounded by time, e.g. one per pane.
    """
    previous_max_end = f"max({end}) {over(keys, start, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    return (
        frame.selectExpr(
            "*",
            f"if({start} - {previous_max_end} <= {max_gap}, NULL, {start}) AS _opens",
        )
        .selectExpr("*", f"max(_opens) {over(keys, start)} AS run_start")
        .drop("_opens")
    )
