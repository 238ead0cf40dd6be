"""Build feature vectors from column expressions."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def log_size(value: Column | str) -> Column:
    """Return ln(1 + value), treating null and negative values as 0. Reduces skew in long-tailed counts and sums."""
    return F.log1p(F.greatest(value, F.lit(0)))


def assemble_vector(features: Iterable[Column]) -> Column:
    """Assemble the columns into one MLlib vector, casting booleans to 0 or 1."""
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
