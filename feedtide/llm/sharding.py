"""Shards cut from a Hilbert curve through several metadata dimensions. SQL functions only.

A run of the curve is a compact region, so each shard holds a narrow range of every dimension, and a
reader that filters on any of them can skip most files by their minimum and maximum.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    col,
    expr,
    floor,
    get,
    greatest,
    grouping,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from feedtide.llm.corpus import doc_key, restore_columns, stash_columns, text_or_empty
from feedtide.llm.prefix_sums import PrefixSums, SortedList
from feedtide.llm.salting import salt_hot_keys
from feedtide.session import materialize, materialize_with_metrics, spread_by

# What a row costs in a file besides its text.
ROW_OVERHEAD_BYTES = 16


def stored_size() -> Column:
    """The bytes that a document takes in a shard."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    dimensions: Sequence[Column | str],
    size: Column | None = None,
    bits: int = 8,
    max_repeats: int = 4096,
) -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0) to every row.

    Each dimension, of any sortable type, is quantised into ``2 ** bits`` cells of about equally many
    rows. Rows are sorted by the curve index of their cells and cut into runs of equal ``size``
    (`stored_size` by default; a constant gives equal row counts). A shard misses its fair share by
    less than the largest row. Rows of one cell follow ``doc_id``, so a hot cell spans several shards.

    Null sorts first in every dimension, and a null text counts as empty. Repeated rows get adjacent
    places; more than ``max_repeats`` of them are spread over tasks, which changes no result. Shards
    stay empty only if a row is larger than a share. Given columns with one of the three names are
    replaced, and an empty table gives an empty result. Such repeats aside, the rows are shuffled once.
    """
    if shards < 1 or bits < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "There must be a shard, and the curve index must have 1 to 63 bits."
        )
    axes = {
        f"axis_{n}": col(axis) if isinstance(axis, str) else axis
        for n, axis in enumerate(dimensions)
    }
    weight = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    rows = stash_columns(
        docs, **axes, doc=doc_key(docs), size=weight, one=lit(1), salt=lit(0)
    )
    narrow = ["doc", "size", "salt", "one"]
    points, total = materialize_with_metrics(
        rows.select(*axes, *narrow),
        "shard-points",
        "count(*) AS rows",
        "nvl(sum(size), 1) AS size",
    )
    curve = hilbert_index(_quantise(points, list(axes), total["rows"], bits), bits)
    hot = points.groupBy("doc").count().filter(col("count") > max_repeats).select("doc")
    if not hot.isEmpty():
        points = rows = salt_hot_keys(rows, hot)
    located = materialize(points.select(curve.alias("curve"), *narrow), "shard-curve")
    running = PrefixSums(
        located,
        {"size_before": "size", "rows_before": "one"},
        order=["curve", "doc", "size", "salt"],
    )

    # A row belongs to the shard in which its middle lies.
    middle = f"CAST(2 * size_before + size AS DECIMAL(20)) * {shards} div {2 * total['size']}"
    shard = expr(middle).cast("int")
    openers = SortedList(
        running.add_to(located)
        .groupBy(shard.alias("shard"))
        .agg(F.min("rows_before").alias("row"))
    )
    opener = get(
        openers.rows, openers.count_while(lambda entry: entry["shard"] < col("shard"))
    )
    placed = (
        running.add_to(rows.withColumn("curve", curve))
        .withColumn("shard", shard)
        .withColumn("slot", col("rows_before") - opener["row"])
    )
    return restore_columns(placed, docs.columns, ["curve", "shard", "slot"])


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1 << 18) -> None:
    """Write the result of `assign_shards` to a new folder, with one Parquet file in each ``shard=<n>/shard_part=<m>``.

    A part is ``rows_per_file`` consecutive slots, in order. It is thus a run of the curve itself, and a
    shard of any size is written by many tasks. A given ``shard_part`` column is replaced.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    folders = ["shard", "shard_part"]
    parts = spread_by(
        sharded.withColumn("shard_part", expr(f"slot div {rows_per_file}")), *folders
    )
    parts.sortWithinPartitions(*folders, "slot").write.partitionBy(*folders).parquet(
        path
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """A manifest for pruning: each shard's ``rows``, and the ``min_`` and ``max_`` of each named column."""
    extremes = [
        bound(name).alias(f"{bound.__name__}_{name}")
        for name in dimensions
        for bound in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *extremes)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place along a Hilbert curve of the point whose coordinates are ``cells``, each below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): from the top bit down, undo each level's
    reflections and exchanges of axes; the interleaved bits are then the Gray code of the index.
    """
    count = len(cells)

    def untwist(point: Column, step: Column) -> Column:
        axis, lower = step["axis"], step["lower"]
        reflect = point[axis].bitwiseAND(lower + 1) != 0
        change = when(reflect, lower).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(lower)
        )
        return transform(
            point,
            lambda value, n: when(
                (n == 0) | (n == axis) & ~reflect, value.bitwiseXOR(change)
            ).otherwise(value),
        )

    def interleave(point: Column) -> Column:
        spread = (
            shiftleft(
                shiftright(point[axis], bit).bitwiseAND(1),
                bit * count + count - 1 - axis,
            )
            for bit in range(bits)
            for axis in range(count)
        )
        return reduce(lambda left, right: left.bitwiseOR(right), spread)

    steps = [
        f"named_struct('axis', {axis}, 'lower', {(1 << bit) - 1}L)"
        for bit in reversed(range(bits))
        for axis in range(count)
    ]
    start = array(*cells).cast("array<long>")
    gray = aggregate(expr(f"array({', '.join(steps)})"), start, untwist, interleave)
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        gray,
        lambda code, by: code.bitwiseXOR(call_function("shiftright", code, by)),
    )


def _quantise(
    points: DataFrame, axes: list[str], total_rows: int, bits: int
) -> list[Column]:
    """For each axis, the cell of a row's value: the exact quantile at the middle of the rows with that value."""
    counts = materialize(
        points.groupingSets([[axis] for axis in axes], *axes).agg(
            array_position(array(*map(grouping, axes)), 0).alias("axis"),
            F.count("*").alias("rows"),
        ),
        "shard-values",
    )
    ranked = PrefixSums(
        counts, {"rows_before": "rows"}, order=axes, within=["axis"]
    ).add_to(counts)
    cell = floor(
        (col("rows_before") + col("rows") / 2) / max(total_rows, 1) * (1 << bits)
    )
    floors = materialize(
        ranked.groupBy("axis", cell.alias("cell")).agg(
            F.min(struct(*axes)).alias("least")
        ),
        "shard-cells",
    )

    def cell_on(number: int, axis: str) -> Column:
        steps = SortedList(
            floors.filter(col("axis") == number).select("cell", f"least.{axis}")
        )
        passed = steps.count_while(
            lambda step: step[axis].isNull() | (step[axis] <= col(axis))
        )
        return get(steps.rows, passed - 1)["cell"]

    return [cell_on(number, axis) for number, axis in enumerate(axes, 1)]
