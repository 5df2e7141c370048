"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_TOTAL

# Below this percentage, growth in basis points fits in the long returned by integer division.
_EXACT_GROWTH_LIMIT = 1e15


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def cast_to_doubles(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts the given decimal columns to double."""
    return {name: F.col(name).cast("double") for name in columns}


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, rounded half away from zero to one decimal.

    Null if either amount is null or ``previous`` is 0. The percentage is first truncated to two
    decimals in exact arithmetic, because floating-point error can round a tie the wrong way.
    """
    change = current - previous
    approx = F.try_divide(100 * change.cast("double"), previous.cast("double"))
    basis_points = F.call_function("div", change * 10_000, F.nullif(previous, F.lit(0)))
    exact = F.round(basis_points.cast("decimal(20,0)") / 100, 1).cast("double")
    return F.when(F.abs(approx) < _EXACT_GROWTH_LIMIT, exact).otherwise(
        F.round(approx, 1)
    )
