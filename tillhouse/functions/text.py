"""Column expressions for strings."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import STRING


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or all spaces. Tabs and no-break spaces are not blank."""
    return F.isnull(text) | (F.trim(text) == "")


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents. This is a pandas UDF, so apply it to distinct labels only.

    Spark has no Unicode decomposition, and its accent-insensitive collations treat more characters as
    equal than this does, such as a space and a no-break space.
    """

    def normalize_label(label: str) -> str:
        decomposed = unicodedata.normalize("NFD", label)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    @F.pandas_udf(STRING)
    def normalize_labels(labels: pd.Series) -> pd.Series:
        return labels.map(normalize_label, na_action="ignore")

    return normalize_labels(text)
