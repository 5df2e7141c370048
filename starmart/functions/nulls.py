"""Predicates for filtering nulls."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null.

    Unlike ``dropna``, this is pushed down into Parquet scans and to each side of a join.
    """
    return reduce(and_, map(F.isnotnull, columns))
