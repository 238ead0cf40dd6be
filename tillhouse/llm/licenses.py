"""Detect licences by sentence matching (German, Manabe and Inoue, 2010). Runs in the JVM, without a shuffle.

Each sentence is encoded as one or more symbols: ``<identifier>`` for known licence wording, ``?`` for
other legal text and ``-`` for anything else. Rules are applied to the resulting sequence, so matching
ignores line wrapping, comment markers, case and punctuation, but is sensitive to clause order.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import select_texts
from tillhouse.llm.license_rules import (
    CATEGORIES,
    ADDITIONAL_GRANT_REPLACEMENT,
    GRANT_PATTERN,
    LEGAL_KEYWORDS,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Maximum number of unrecognised sentences allowed between consecutive sentences of a rule.
MAX_SENTENCE_GAP = 3

# Matches terminal punctuation, a blank line, or the start of a line such as "License: MIT".
_SENTENCE_END = (
    r"[.!?](?<!\bv\.)[\"')]*\s|\n(?:[\s#*/;-]*\n|[ \t#*/;-]*+(?=licen[cs]e:))"
)


def _has_legal_keyword(text: Column) -> Column:
    return reduce(operator.or_, [text.contains(keyword) for keyword in LEGAL_KEYWORDS])


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise spelling and versions (``3`` to ``3.0``), with single spaces between words and at both ends."""
    replacements = [
        ("licence", "license"),
        ("©", " copyright "),
        (r"(?<=\d)\+", " or later "),
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^\p{L}\d.]+", " "),
        (r"(?<=[ lv])(\d)(?= )", "$1.0"),
    ]
    return _apply_replacements(F.concat(F.lit(" "), sentence, F.lit(" ")), replacements)


def _sentence_to_symbols(
    sentence: Column, sentence_patterns: Sequence[tuple[str, str]]
) -> Column:
    normalised = _normalise_sentence(sentence)
    expanded = F.when(
        normalised.rlike(GRANT_PATTERN),
        F.regexp_replace(normalised, *ADDITIONAL_GRANT_REPLACEMENT),
    ).otherwise(normalised)
    tagged = _apply_replacements(
        expanded,
        [(f" (?:{pattern})(?= )", f" <{name}>") for name, pattern in sentence_patterns],
    )
    identifiers = F.array_join(F.regexp_extract_all(tagged, F.lit("<[^>]+>"), 0), "")
    return F.when(
        _has_legal_keyword(sentence), F.regexp_replace(identifiers, "^$", "?")
    ).otherwise("-")


def _rule_to_replacement(rule: LicenseRule) -> tuple[str, str]:
    symbol_patterns = [
        f"<{re.escape(name)}>".replace(re.escape("#"), r"([\d.]+)")
        for name in rule.sentences.split()
    ]
    return (
        f"[-?]{{0,{MAX_SENTENCE_GAP}}}".join(symbol_patterns),
        f"[{rule.license} {rule.category}]",
    )


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licences declared in each document's full text.

    Returns ``doc_id``, ``licenses`` (distinct and sorted), ``category`` (the most restrictive match, falling
    back to ``unknown`` if there is legal text and ``none`` otherwise), ``sentence_ids`` (recognised sentences
    in order) and ``n_unknown_sentences`` (unrecognised legal sentences, for manual review). Null or empty text
    yields no licences. Rows are scanned independently, even if their IDs are null or duplicated. Empty input
    returns an empty DataFrame.
    """
    lowercased_df = select_texts(docs).select("doc_id", F.lower("text").alias("text"))
    symbols = F.transform(
        F.split("text", _SENTENCE_END),
        lambda sentence: _sentence_to_symbols(sentence, sentence_patterns),
    )
    sequence = F.when(
        _has_legal_keyword(F.col("text")), F.array_join(symbols, "")
    ).otherwise("")
    sequences_df = lowercased_df.select("doc_id", sequence.alias("sequence"))
    grants_df = sequences_df.withColumn(
        "granted",
        _apply_replacements(
            F.col("sequence"), [_rule_to_replacement(rule) for rule in rules]
        ),
    )
    rights_reserved = F.regexp_replace(
        "granted", *_rule_to_replacement(ALL_RIGHTS_RESERVED_RULE)
    )
    has_grant = F.col("granted").contains("[")
    matched_df = grants_df.withColumn(
        "matched", F.when(has_grant, F.col("granted")).otherwise(rights_reserved)
    )

    def extract_matches(pattern: str, column: str = "matched") -> Column:
        return F.regexp_extract_all(column, F.lit(pattern), 1)

    category_cases = [
        F.when(F.col("matched").contains(f" {category}]"), category)
        for category in reversed(CATEGORIES)
    ]
    return matched_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(extract_matches(r"\[(\S+) "))).alias("licenses"),
        F.coalesce(
            *category_cases,
            F.when(F.col("sequence").rlike("[<?]"), "unknown"),
            F.lit("none"),
        ).alias("category"),
        extract_matches("<([^>]+)>", "sequence").alias("sentence_ids"),
        F.regexp_count("sequence", F.lit(r"\?"))
        .cast("long")
        .alias("n_unknown_sentences"),
    )
