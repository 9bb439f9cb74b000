"""Column expressions for text, points, map projections, polygon geometry and string distance."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, explode, when


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that filtering on it does not evaluate it twice.

    Predicate pushdown inlines the expression into the filter, but cannot cross a generator.
    """
    return explode(array(expr))


def array_where(values: Iterable[Column], conditions: Iterable[Column]) -> Column:
    """Return an array of the ``values`` whose condition is true, preserving order.

    This supports codegen, whereas ``array_compact`` and its child expressions are interpreted.
    """
    parts = (
        when(condition, array(value)) for value, condition in zip(values, conditions)
    )
    return concat(*(part.otherwise(array()) for part in parts))
