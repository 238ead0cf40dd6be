import pytest
from pyspark.sql import functions as F

from tillhouse.llm.ranking import top_rows


@pytest.mark.parametrize("limit", [1, 137, 5000])
def test_histogram_top_k_matches_full_sort(spark, limit):
    df = spark.range(1000).withColumn(
        "weight", 1 + F.floor(3000 / (1 + F.col("id") * 7 % 1000))
    )
    expected = sorted(df.collect(), key=lambda row: (-row.weight, row.id))[:limit]
    assert top_rows(df, F.col("weight"), "id", limit).collect() == expected
