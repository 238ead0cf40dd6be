"""Detect documents that contain benchmark passages by searching a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, exclude_by_keys
from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.operators.joins import join_null_safe
from tillhouse.storage import create_scratch_folder, scratch_scope

WINDOW_WORDS = 10
# A passage with up to this many extra words inserted into a window is reported as a near match.
SLOP_WORDS = 2


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Measure each indexed document's overlap with the ``benchmark`` (``item_id``, ``text``).

    Returns one row per indexed row: ``DOC_KEY``, ``n_words``, ``n_hit`` (the number of words covered by exact
    window matches), and the sorted ids of the ``items`` matched exactly and of the ``near_items``
    matched only with inserted words. Null and empty texts have no words and match nothing. Items that
    share an id count once, duplicate documents get identical results, and an empty benchmark matches nothing.
    """
    exact_end = F.when(F.col("exact"), F.col("end"))
    preceding_rows = (
        Window.partitionBy(DOC_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        exact_end - F.greatest("start", F.max(exact_end).over(preceding_rows)), F.lit(0)
    )
    matches = index.search(benchmark, window, slop).withColumn(
        "newly_hit", new_hit_count
    )
    hits = matches.groupBy(DOC_KEY).agg(
        F.sum("newly_hit").alias("n_hit"),
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        F.collect_set("item_id").alias("all_items"),
    )
    empty_array = F.array().cast("array<string>")
    return join_null_safe(index.documents, hits, DOC_KEY, "left").select(
        *DOC_KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.sort_array("items"), empty_array).alias("items"),
        F.coalesce(
            F.sort_array(F.array_except("all_items", "items")), empty_array
        ).alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain an exact match of any ``benchmark`` window, keeping all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. The index is deleted after use.
    """
    spark = docs.sparkSession
    contaminated_path = f"{create_scratch_folder(spark)}/contaminated"
    with scratch_scope(spark):
        index = PositionalIndex.build(docs, f"{create_scratch_folder(spark)}/index")
        index.search(benchmark, window).select(DOC_KEY).distinct().write.parquet(
            contaminated_path
        )
    return exclude_by_keys(docs, spark.read.parquet(contaminated_path))
