import pytest
from pyspark.sql import functions as F

from dueline.llm.bounded import first_rows


@pytest.mark.parametrize("value", ["xxhash64(id)", "id % 3", "id * 0"])
@pytest.mark.parametrize("count", [0, 50_000])
def test_first_rows_matches_sort_and_limit(spark, count, value):
    df = spark.range(count)
    actual = first_rows(df, 100, F.expr(value), "id")
    assert actual.collect() == df.orderBy(F.expr(value), "id").take(100)
