"""Column expressions for bucketing customers into age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Maps each band label to its inclusive upper bound.
AGE_BANDS = {
    "18-25": 25.0,
    "26-35": 35.0,
    "36-45": 45.0,
    "46-55": 55.0,
    "55+": float("inf"),
}
MAX_PLAUSIBLE_AGE = 100


def lookup_group(age: Column) -> Column:
    """Return the age band used to serve recommendations. Out-of-range ages map to the first or last band."""
    return coalesce(
        *[when(age <= upper_bound, label) for label, upper_bound in AGE_BANDS.items()]
    )


def fit_group(age: Column) -> Column:
    """Return the age band used to aggregate purchases during fitting, or null for out-of-range ages."""
    return when((age > 0) & (age <= MAX_PLAUSIBLE_AGE), lookup_group(age))
