"""Date spines for filling gaps in daily data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and calendar day, spanning the range of ``date_col`` across all groups."""
    spine = df.select(F.sequence(F.min(date_col), F.max(date_col)).alias(date_col))
    if by:
        spine = df.select(*by).distinct().withColumn(date_col, spine.scalar())
    return spine.withColumn(date_col, F.explode(date_col))
