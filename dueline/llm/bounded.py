"""Top-k row selection for tables of any size.

A plain sort and limit sends k rows from every task to a single partition. Filtering on an
approximate cutoff first keeps that volume from growing with the number of tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.workspace import store_and_measure

_SURPLUS = 4
_ACCURACY = 10_000


def first_rows(
    df: DataFrame, limit: int, sort_key: Column, *tiebreakers: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending integer ``sort_key``, then ``tiebreakers``."""
    df, metrics = store_and_measure(df, count=F.count("*"))
    count = metrics["count"]
    while count > _SURPLUS * limit:
        # The margin covers the percentile's approximation error, so no top-k row is filtered out.
        quantile = min(1.0, (limit + 1) / count + 2 / _ACCURACY)
        cutoff = df.agg(
            F.percentile_approx(sort_key.cast("double"), quantile, _ACCURACY)
        ).first()[0]
        df = df.filter(sort_key.cast("double") <= cutoff)
        previous_count, count = count, df.count()
        if count == previous_count:
            break
    return df.orderBy(sort_key, *tiebreakers).limit(limit)
