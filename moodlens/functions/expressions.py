"""Expression helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to the lambda variable ``v``."""
    return F.get(F.transform(F.array(value), body), 0)
