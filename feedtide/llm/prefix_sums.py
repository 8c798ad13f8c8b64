"""Exact running totals in any sort order, spread over the cluster however large a group is. SQL functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedtide.session import get_shuffle_partitions

_RANGES_PER_TASK = 16


class SortedList:
    """The distinct rows of a small DataFrame as one sorted constant, which expressions can search."""

    def __init__(self, rows: DataFrame):
        gathered = collect_set(struct("*"))
        self._length, text = rows.agg(size(gathered), to_json(gathered)).first()
        self.rows = sort_array(from_json(lit(text), ArrayType(rows.schema)))

    def count_while(self, holds) -> Column:
        """The length of the prefix whose rows satisfy ``holds(row)``, by binary search."""

        def advance(count: Column, step: Column) -> Column:
            further = count + step
            return when(
                (further <= self._length) & holds(get(self.rows, further - 1)), further
            ).otherwise(count)

        steps = [1 << bit for bit in range(self._length.bit_length(), -1, -1)]
        return aggregate(lit(steps), lit(0), advance)


class PrefixSums:
    """Gives each row the totals of the rows before it in ``order``, among those with the same ``within``.

    The order is cut into ranges. ``summary``, a narrow stored copy of the rows, gives each range the
    totals of all earlier ones, so that every range can be scanned on its own and the rows themselves
    are shuffled only once. The cuts balance the work and have no effect on the result; they are
    constants, so a task that runs again sees the same rows. ``sums`` maps each new column to the
    column that it adds up. Rows that tie in ``order`` must tie in those too.
    """

    def __init__(
        self,
        summary: DataFrame,
        sums: Mapping[str, str],
        order: Sequence[str],
        within: Sequence[str] = (),
    ):
        self._sums = sums
        self._order = order
        self._within = within
        stride = (
            summary.count()
            // (_RANGES_PER_TASK * get_shuffle_partitions(summary.sparkSession))
            + 1
        )
        cuts = SortedList(
            summary.filter(xxhash64(*within, *order) % stride == 0).select(*order)
        )
        self._range = cuts.count_while(lambda cut: cut <= struct(*order)).alias(
            "_range"
        )
        # This window holds one row per range, so its size follows the cluster and not the data.
        earlier = (
            Window.partitionBy(*within)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        self._seeds = (
            summary.groupBy(*within, self._range)
            .agg(*(F.sum(amount).alias(name) for name, amount in sums.items()))
            .select(
                *within,
                "_range",
                *(F.sum(name).over(earlier).alias(name) for name in sums)
            )
        )

    def add_to(self, rows: DataFrame) -> DataFrame:
        """``rows``, which are those of the summary with any further columns, and their running totals."""
        scan = (
            Window.partitionBy("_range", *self._within)
            .orderBy(asc_nulls_first("_is_row"), *self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        amounts = (col(amount).alias(name) for name, amount in self._sums.items())
        return (
            rows.select("*", self._range, lit(True).alias("_is_row"), *amounts)
            .unionByName(self._seeds, allowMissingColumns=True)
            .withColumns(
                {name: coalesce(F.sum(name).over(scan), lit(0)) for name in self._sums}
            )
            .filter("_is_row")
            .drop("_range", "_is_row")
        )
