"""Named SQL filter conditions for relative time periods.

Time is relative to the current application: day and month offsets are negative in the past.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from riskloom.functions.names import quoted

# Lengths of the nested lookback windows, in days.
LOOKBACK_DAYS = (30, 90, 120, 365)
# Inclusive upper bounds of the age buckets, in months. An open-ended bucket follows the last bound.
BUCKET_MONTHS = (2, 4, 12, 24, 36)


def build_lookback_filters(
    day_column: str,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
    inclusive: bool = True,
) -> dict[str, str]:
    """Build filters named `30day`, `90day`, ... that select rows at most that old, with no upper bound on the day."""
    comparison = ">=" if inclusive else ">"
    return {
        f"{days}day": f"{quoted(day_column)} {comparison} {-days}"
        for days in lookback_days
    }


def build_age_bucket_filters(
    age_column: str, upper_bounds: Sequence[int] = BUCKET_MONTHS
) -> dict[str, str]:
    """Build filters `2mon`, `4mon`, ..., `above` for disjoint, right-closed buckets of a non-negative age in months."""
    age_column = quoted(age_column)
    lower_filters = [
        f"{age_column} >= 0",
        *(f"{age_column} > {bound}" for bound in upper_bounds),
    ]
    bounded_filters = {
        f"{bound}mon": f"{lower} AND {age_column} <= {bound}"
        for lower, bound in zip(lower_filters, upper_bounds)
    }
    return {**bounded_filters, "above": lower_filters[-1]}


def period_name(periods: Mapping[str, str]) -> Column:
    """Return the name of the first period whose condition matches the row, or null if none matches."""
    return coalesce(
        *(when(expr(condition), name) for name, condition in periods.items())
    )
