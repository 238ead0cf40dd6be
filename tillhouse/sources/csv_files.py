"""Read CSV files into typed records, each with its source position and a parse status.

Files are read as text lines, so a large file can be split across tasks. Lines are merged only when
they form one well-formed record, so a malformed record does not corrupt adjacent records.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions import csv_fields
from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.operators.ordered import with_running_sums
from tillhouse.storage import materialize

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def read_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str, csv: CsvFormat
) -> DataFrame:
    """Read the lines of all files under ``input_dir``, using ``spark.read`` or ``spark.readStream``."""
    return reader.text(
        input_dir, lineSep=csv.line_end, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("raw_text"),
    )


def parse_records(records: DataFrame, schema: StructType, csv: CsvFormat) -> DataFrame:
    """Parse ``raw_text`` into the columns of ``schema`` by position, and add a ``status`` column.

    The status is 'bad_shape' for a wrong field count or malformed quoting, 'bad_value' for a field that
    cannot be cast to its column's type, and 'loaded' otherwise. Materialize the result before filtering
    on it, or predicate pushdown will duplicate all of the parsing expressions in the filter.
    """
    tokenized = records.withColumn(
        "_fields", csv_fields.split_fields(F.col("raw_text"), len(schema), csv)
    )
    string_cols = {
        f"_text_{name}": csv_fields.unquote_field(F.get("_fields", i), csv)
        for i, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: csv_fields.try_cast_field(
            F.col(f"_text_{field.name}"), field.dataType, csv
        )
        for field in schema
    }
    cast_failed = reduce(
        operator.or_,
        [F.isnotnull(f"_text_{name}") & F.isnull(name) for name in schema.names],
    )
    status = (
        F.when(F.isnull("_fields"), BAD_SHAPE)
        .when(cast_failed, BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        tokenized.withColumns(string_cols)
        .withColumns(typed_cols)
        .select(*records.columns, status.alias("status"), *typed_cols)
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Derive ``line_no`` and ``load_seq`` from an ``_id`` that is consecutive within each file block.

    Only the per-block line counts are sorted: one row per input split rather than one per line.
    """
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("_id").alias("last_id")
    )
    windows = {
        "load_seq": Window.orderBy("file_name", "block"),
        "line_no": Window.partitionBy("file_name").orderBy("block"),
    }
    offsets = {
        name: F.sum("lines").over(window) - F.col("last_id")
        for name, window in windows.items()
    }
    # Materialize the offsets so that the planner knows their size and can join without shuffling the lines.
    lines_with_offsets = lines.join(
        materialize(blocks.withColumns(offsets).drop("lines", "last_id")),
        ["file_name", "block"],
    )
    return lines_with_offsets.withColumns(
        {name: F.col(name) + F.col("_id") for name in windows}
    ).drop("block", "_id")


def _find_multiline_records(
    lines: DataFrame, num_fields: int, csv: CsvFormat
) -> DataFrame:
    """Return the ``first`` and ``last`` ``load_seq`` of each well-formed multiline record, of any length.

    Only lines containing a quote can start or end one. A record with an unclosed quote continues to the next
    line that does not leave it open, so running counts of such lines and of separators match starts to ends.
    """
    text = F.col("raw_text")
    continuation = csv_fields.as_continuation(text, csv)
    quoted_lines = lines.filter(text.contains(csv.quote)).select(
        "load_seq",
        "file_name",
        F.when(
            csv_fields.ends_inside_quotes(text, csv),
            csv_fields.count_separators(text, csv),
        ).alias("opened_after"),
        (~csv_fields.ends_inside_quotes(continuation, csv)).cast("int").alias("stop"),
        csv_fields.ends_with_complete_field(continuation, csv).alias("closes"),
        csv_fields.count_separators(continuation, csv).alias("separators"),
    )
    counts = {"stops": F.col("stop"), "fields": F.col("separators")}
    quoted_lines = with_running_sums(materialize(quoted_lines), ["load_seq"], counts)
    join_keys = ["file_name", "stops", "fields"]
    expected_end_counts = {
        "stops": F.col("stops") + 1,
        "fields": F.col("fields") + num_fields - 1 - F.col("opened_after"),
    }
    start_lines = (
        quoted_lines.filter(F.isnotnull("opened_after"))
        .withColumns(expected_end_counts)
        .select(*join_keys, "load_seq")
    )
    end_lines = quoted_lines.filter("closes").select(
        *join_keys, F.col("load_seq").alias("last")
    )
    candidate_spans = materialize(
        start_lines.join(end_lines, join_keys).select("load_seq", "last")
    )
    # A line that ends one record cannot also start another.
    valid_spans = candidate_spans.join(
        candidate_spans.select(F.col("last").alias("load_seq")), "load_seq", "left_anti"
    )
    return valid_spans.groupBy("last").agg(F.min("load_seq").alias("first"))


def _merge_multiline_records(
    lines: DataFrame, num_fields: int, csv: CsvFormat
) -> DataFrame:
    """Merge the lines of each well-formed multiline record into one row. Other lines are not shuffled."""
    text = F.col("raw_text")
    if lines.filter(
        text.contains(csv.quote) & csv_fields.ends_inside_quotes(text, csv)
    ).isEmpty():
        return lines
    spans = _find_multiline_records(lines, num_fields, csv)
    span_lines = materialize(
        spans.select("first", F.explode(F.sequence("first", "last")).alias("load_seq"))
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("load_seq", "raw_text"))
    ).raw_text
    merged = (
        lines.join(span_lines, "load_seq")
        .groupBy("first", "file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, csv.line_end).alias("raw_text"),
        )
    )
    return lines.join(span_lines, "load_seq", "left_anti").unionByName(
        merged.withColumnRenamed("first", "load_seq")
    )


def to_records(
    lines: DataFrame, schema: StructType, csv: CsvFormat, keep_text: bool = False
) -> DataFrame:
    """Parse the output of :func:`read_lines` into records, skipping header lines.

    ``line_no`` is the line on which a record starts; ``load_seq`` numbers lines across all files in
    path order. Header names are ignored, so a file's ``id`` column can map to ``item_id``.
    Successfully loaded records retain their ``raw_text`` only if ``keep_text`` is set.
    """

    def parse_and_materialize(records: DataFrame) -> DataFrame:
        text = F.when(F.lit(keep_text) | (F.col("status") != LOADED), F.col("raw_text"))
        return materialize(
            parse_records(records, schema, csv).withColumn("raw_text", text)
        )

    def number_and_skip_headers(df: DataFrame) -> DataFrame:
        return _add_line_numbers(df).filter(F.col("line_no") > csv.header_lines)

    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    if csv.multiline:
        return parse_and_materialize(
            _merge_multiline_records(
                number_and_skip_headers(materialize(lines)), len(schema), csv
            )
        )
    return number_and_skip_headers(parse_and_materialize(lines))
