"""Parse CSV records into fields and cast them, using built-in Spark expressions.

Spark's CSV reader supports only one escape character, lets an unclosed quote consume subsequent
records and casts leniently. The shop's exports escape quotes in two ways and contain malformed records.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.times import parse_time
from tillhouse.schemas import AMOUNT, LONG, STRING, TIMESTAMP_NTZ

# The only accepted formats for ids, amounts and timestamps.
VALUE_PATTERNS = {
    LONG: r"[0-9]{1,18}",
    AMOUNT: r"-?[0-9]+(\.[0-9]+)?",
    TIMESTAMP_NTZ: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options.

    A quote inside a quoted field is doubled or backslash-escaped. With ``multiline``, a quoted field may
    contain any number of line breaks. Without it every line break ends a record, which is faster and keeps
    an unclosed quote from affecting later lines. ``time_format`` is a Spark datetime pattern, for timestamps
    that are not formatted like 2021-01-31 23:59:59.
    """

    separator: str = ","
    quote: str = '"'
    line_end: str = "\n"
    null_marker: str = r"\N"
    header_lines: int = 1
    multiline: bool = True
    time_format: str | None = None

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "separator and quote must be two different single characters"
            )


def _build_patterns(csv: CsvFormat) -> tuple[str, str, str]:
    """Build the regexes for a separator, a complete field and an unclosed quoted field.

    Possessive quantifiers prevent backtracking, so a record of any length is scanned only once.
    """
    separator = re.escape(csv.separator)
    quote = re.escape(csv.quote)
    unclosed_field = rf"{quote}(?:[^{quote}\\]++|{quote}{quote}|\\{quote}?+)*+"
    unquoted_field = rf"(?!{quote})[^{separator}]*+"
    return separator, f"(?:{unclosed_field}{quote}|{unquoted_field})", unclosed_field


def is_well_formed(record: Column, num_fields: int, csv: CsvFormat) -> Column:
    """Return true if the record consists of exactly ``num_fields`` complete fields."""
    separator, field, _ = _build_patterns(csv)
    return record.rlike(rf"\A{field}(?:{separator}{field}){{{num_fields - 1}}}\z")


def split_fields(record: Column, num_fields: int, csv: CsvFormat) -> Column:
    """Split the record into raw fields, or return null if it is malformed."""
    separator, field, _ = _build_patterns(csv)
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(csv.separator)), F.lit(f"({field}){separator}")
    )
    fields = F.when(record.contains(csv.quote), quote_aware_split).otherwise(
        F.split(record, separator)
    )
    return F.when(is_well_formed(record, num_fields, csv), fields)


def ends_inside_quotes(line: Column, csv: CsvFormat) -> Column:
    """Return true if the line ends inside a quoted field."""
    separator, field, unclosed_field = _build_patterns(csv)
    return line.rlike(rf"\A(?:{field}{separator})*+{unclosed_field}\z")


def ends_with_complete_field(line: Column, csv: CsvFormat) -> Column:
    """Return true if the line consists of any number of complete fields."""
    separator, field, _ = _build_patterns(csv)
    return line.rlike(rf"\A(?:{field}{separator})*+{field}\z")


def count_separators(line: Column, csv: CsvFormat) -> Column:
    """Count the line's field separators, ignoring those inside quotes."""
    separator, field, _ = _build_patterns(csv)
    return F.regexp_count(line, F.lit(rf"\G{field}{separator}"))


def as_continuation(line: Column, csv: CsvFormat) -> Column:
    """Prefix the line so that it parses as the continuation of a quoted field from the previous line."""
    return F.concat(F.lit(csv.quote + csv.line_end), line)


def unquote_field(field: Column, csv: CsvFormat) -> Column:
    """Unquote and unescape a field. Return null if it is empty or the unquoted null marker."""
    quote = re.escape(csv.quote)
    content = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.when(
        content != "", F.regexp_replace(content, rf"[{quote}\\]({quote})", "$1")
    )
    return F.when(field.startswith(csv.quote), unquoted).when(
        ~field.isin("", csv.null_marker), field
    )


def try_cast_field(text: Column, data_type: DataType, csv: CsvFormat) -> Column:
    """Cast the text to ``data_type``, or return null if it is malformed or out of range."""
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP_NTZ and csv.time_format:
        return parse_time(text, csv.time_format)
    return F.when(
        text.rlike(rf"\A(?:{VALUE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
