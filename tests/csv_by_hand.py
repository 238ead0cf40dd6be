"""Character-by-character reference CSV parser for validating the Spark loader."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.plans.staging import CsvSource
from tillhouse.schemas import AMOUNT, LONG, TIMESTAMP_NTZ


def _parse_quoted_field(record: str, pos: int) -> tuple[str, int]:
    text = ""
    while pos < len(record):
        if record[pos : pos + 2] in ('""', '\\"'):
            text, pos = text + '"', pos + 2
        elif record[pos] == '"':
            return text, pos + 1
        else:
            text, pos = text + record[pos], pos + 1
    raise ValueError("unclosed quote")


def _parse_fields(record: str, num_fields: int) -> list[str | None]:
    fields, pos = [], 0
    while pos <= len(record):
        if record[pos : pos + 1] == '"':
            text, end = _parse_quoted_field(record, pos + 1)
            if record[end : end + 1] not in ("", ","):
                raise ValueError("text after the closing quote")
        else:
            end = (record + ",").index(",", pos)
            text = "" if record[pos:end] == r"\N" else record[pos:end]
        fields.append(text or None)
        pos = end + 1
    if len(fields) != num_fields:
        raise ValueError("wrong number of fields")
    return fields


def _require_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def _parse_value(text: str | None, data_type):
    if text is None:
        return None
    if data_type == LONG:
        return int(_require_match(r"\d{1,18}", text))
    if data_type == TIMESTAMP_NTZ:
        return datetime(
            *map(
                int,
                re.split(
                    "[- :]", _require_match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
                ),
            )
        )
    if data_type == AMOUNT:
        amount = Decimal(_require_match(r"-?\d+(\.\d+)?", text))
        if amount.copy_abs() >= Decimal("99999999.995"):
            raise ValueError(text)
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return text


def expected_load_results(records: list[str], source: CsvSource) -> list[tuple]:
    """Return ``(status, *values)`` for each record in load order. Rejected records have all-null values."""
    num_fields, seen_keys = len(source.fields), set()

    def load_record(record: str) -> tuple:
        status = "bad_shape"
        try:
            raw_values = _parse_fields(record, num_fields)
            status = "bad_value"
            values = [
                _parse_value(text, field.dataType)
                for text, field in zip(raw_values, source.fields)
            ]
        except ValueError:
            return status, *[None] * num_fields
        if source.primary_key and (values[0] is None or values[0] in seen_keys):
            return "missing_key" if values[0] is None else "repeated_key", *[
                None
            ] * num_fields
        seen_keys.add(values[0])
        return "loaded", *values

    return [load_record(record) for record in records]
