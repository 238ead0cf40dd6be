"""Token counts per document field or section.

Tokenising each section separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each document is encoded once and its token character spans are joined to
its section spans. Both are sorted and stored in the same row, so the interval join needs no shuffle.
"""

from collections.abc import Sequence
from enum import Enum
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import whole_text
from tillhouse.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import Columns, map_blocks
from tillhouse.llm.vocabularies import load_vocabulary
from tillhouse.llm.words import utf8_bytes
from tillhouse.schemas import DOUBLE, LONG, STRING, columns


class AllocationRule(Enum):
    """How to allocate a token that spans multiple sections."""

    FIRST = "the section of its first character"
    LAST = "the section of its last character"
    LARGEST = "the section with most of its characters; the first of equals"
    PROPORTIONAL = "each section, by its share of the characters"


# Regex for each line type. Lines that match none are classified as prose.
LINE_TYPE_PATTERNS = {
    "heading": r"^#{1,6} ",
    "list_item": r"^ *+(?:[-*•]|[0-9]+[.)]) ",
    "table_row": r" \| ",
}

_TOKEN_COUNTS_SCHEMA = columns(
    section=LONG,
    name=STRING,
    start=LONG,
    end=LONG,
    n_tokens=DOUBLE,
    n_crossing=LONG,
    document_tokens=LONG,
)


def _section_struct(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def line_sections(text: Column) -> Column:
    """Split text into one section per line, keeping trailing line breaks and labelling by ``LINE_TYPE_PATTERNS``."""

    def classify_line(line: Column) -> Column:
        line_types = [
            F.when(line.rlike(pattern), name)
            for name, pattern in LINE_TYPE_PATTERNS.items()
        ]
        return _section_struct(F.coalesce(*line_types, F.lit("prose")), line)

    return F.transform(
        F.regexp_extract_all(whole_text(text), F.lit(r"[^\n]+\n*|\n+"), 0),
        classify_line,
    )


def field_sections(fields: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column in ``fields``. Each ``separator`` counts towards the preceding field."""
    suffixes = [separator] * (len(fields) - 1) + [""]
    texts = [
        F.concat(whole_text(F.col(name)), F.lit(suffix))
        for name, suffix in zip(fields, suffixes)
    ]
    return F.array(
        *[_section_struct(F.lit(name), text) for name, text in zip(fields, texts)]
    )


def _character_spans(
    texts: pa.StringArray, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets in the concatenated texts, widened to whole characters."""
    cumulative_chars = np.cumsum(utf8_bytes(texts).values & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _allocate_token_shares(overlaps: Ragged, rule: AllocationRule) -> np.ndarray:
    """Return the fraction of each token allocated to each section, given their overlaps in characters."""
    if rule is AllocationRule.PROPORTIONAL:
        return overlaps.values / overlaps.sums(overlaps.values)[overlaps.owners]
    selected_idx = (
        overlaps.bounds[1:] - 1 if rule is AllocationRule.LAST else overlaps.bounds[:-1]
    )
    if rule is AllocationRule.LARGEST:
        selected_idx = np.lexsort([-overlaps.values, overlaps.owners])[selected_idx]
    return np.bincount(selected_idx, minlength=len(overlaps.values))


def _attribute_block_tokens(
    ranks: bytes, rule: AllocationRule, block: pa.RecordBatch
) -> Columns:
    vocabulary = load_vocabulary(".tiktoken", ranks)
    tokens = vocabulary.encode(block["text"].tolist())
    starts, ends = _character_spans(
        block["text"], vocabulary.token_bytes[tokens.values]
    )
    sections = Ragged.from_arrow(block["lengths"])
    offsets = lengths_to_offsets(sections.values)
    num_sections = len(sections.values)

    start_section = np.searchsorted(offsets, starts, "right") - 1
    end_section = np.searchsorted(offsets, ends, "left") - 1
    crossing_idx = np.flatnonzero(start_section != end_section)
    section_counts = end_section[crossing_idx] - start_section[crossing_idx] + 1
    token_idx = np.repeat(crossing_idx, section_counts)
    section_idx = concat_ranges(start_section[crossing_idx], section_counts)
    overlaps = np.minimum(ends[token_idx], offsets[section_idx + 1]) - np.maximum(
        starts[token_idx], offsets[section_idx]
    )
    allocated = np.bincount(
        section_idx,
        _allocate_token_shares(
            Ragged(overlaps, lengths_to_offsets(section_counts)), rule
        ),
        num_sections,
    )

    doc_idx = sections.owners
    doc_first_section = sections.bounds[doc_idx]
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "section": np.arange(num_sections) - doc_first_section,
        "name": block["names"].flatten(),
        "start": offsets[:-1] - offsets[doc_first_section],
        "end": offsets[1:] - offsets[doc_first_section],
        "n_tokens": np.bincount(
            start_section[start_section == end_section], minlength=num_sections
        )
        + allocated.astype(float),
        "n_crossing": np.bincount(section_idx[overlaps > 0], minlength=num_sections),
        "document_tokens": tokens.lengths[doc_idx],
    }


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: Path,
    rule: AllocationRule = AllocationRule.LARGEST,
) -> DataFrame:
    """Count tokens per section using the ``.tiktoken`` vocabulary at ``ranks_path``.

    ``sections`` is an array of (``name``, ``text``) structs that together make up the document, e.g. from
    :func:`line_sections` or :func:`field_sections`. Returns one row per section: ``doc_id``, ``section``
    (zero-based), ``name``, ``start`` and ``end`` in code points, ``n_tokens``, ``n_crossing`` (tokens shared
    with another section) and ``document_tokens``. Under every rule, ``n_tokens`` sums to ``document_tokens``.

    Null text is treated as empty. A document without sections gets one unnamed, empty section. Rows are
    processed independently, even if their ids are null or duplicated. Empty input returns no rows.
    """
    default_sections = F.array(_section_struct(F.lit(None).cast("string"), F.lit("")))
    sections_df = docs.select("doc_id", sections.alias("sections"))
    sections_df = sections_df.withColumn(
        "sections",
        F.when(F.size("sections") > 0, F.col("sections")).otherwise(default_sections),
    )
    texts_df = sections_df.select(
        "doc_id",
        F.col("sections.name").alias("names"),
        F.transform("sections.text", whole_text).alias("texts"),
    )
    lengths = F.transform("texts", lambda text: F.length(text))
    input_df = texts_df.select(
        "doc_id",
        "names",
        lengths.alias("lengths"),
        F.array_join("texts", "").alias("text"),
    )
    process_block = partial(
        _attribute_block_tokens, Path(ranks_path).read_bytes(), rule
    )
    return map_blocks(
        input_df,
        "text",
        process_block,
        columns(input_df.select("doc_id").schema, _TOKEN_COUNTS_SCHEMA),
    )
