"""Keep the optimizer from repeating a costly expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """The value, behind a generator that later filters and joins cannot be pushed through.

    A condition on a plain column is pushed down with every step that led to it copied in, many
    times over.
    """
    return F.explode(F.array(value))
