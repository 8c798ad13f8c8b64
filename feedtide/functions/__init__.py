"""Builders for scalar Spark SQL expressions.

Each builder takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``. A string
needs a single JVM call, whereas a ``Column`` tree needs a dozen per node. That overhead matters because
the streaming jobs rebuild their query plans every ten seconds.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, for methods such as ``agg``."""
    return [expr(text) for text in expressions]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, allowed: Iterable[str]) -> str:
    """Build an ``IN`` predicate that checks ``value`` against the allowed strings."""
    return f"{value} IN ({', '.join(map(quoted, allowed))})"


def over(keys: Iterable[str], order: str, frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_by = ", ".join(keys)
    return f"OVER (PARTITION BY {partition_by or 'true'} ORDER BY {order} {frame})"


def evaluate_once(value: str, name: str) -> str:
    """Build a select expression that evaluates an expensive ``value`` exactly once per row.

    Catalyst inlines a plain alias into every filter it pushes down, but a generator blocks the pushdown.
    """
    return f"explode(array({value})) AS {name}"
