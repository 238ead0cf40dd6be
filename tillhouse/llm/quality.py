"""Text quality filters based on how well public vocabularies tokenise a document.

Prose falls into a narrow range of characters per token, rarely needs byte fallback and uses varied
tokens. Markup, tables, broken encodings and repetitive text do not. Typical values depend on the language,
so each text is compared with the median for its language and script. It is also checked against fixed
per-script thresholds, which still apply when most texts in a language are low quality.
"""

import operator
import string
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    whole_text,
    exclude_by_keys,
)
from tillhouse.llm.ragged import Ragged, lengths_to_offsets
from tillhouse.llm.tasks import Columns, derive_columns
from tillhouse.llm.vocabularies import load_vocabulary
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DOUBLE, LONG, STRING, columns
from tillhouse.storage import materialize


class ScriptProfile(NamedTuple):
    letters: str
    least_chars_per_token: float
    most_fallback_share: float


# Thresholds that hold for every language in a script. Rarer scripts rely on byte fallback, so theirs are looser.
SCRIPTS = {
    "Latin": ScriptProfile(r"\p{Latin}", 1.0, 0.3),
    "Cyrillic": ScriptProfile(r"\p{Cyrillic}", 1.0, 0.3),
    "Greek": ScriptProfile(r"\p{Greek}", 0.7, 0.5),
    "Arabic": ScriptProfile(r"\p{Arabic}", 0.7, 0.5),
    "Hebrew": ScriptProfile(r"\p{Hebrew}", 0.7, 0.5),
    "Hangul": ScriptProfile(r"\p{Hangul}", 0.4, 0.8),
    "Han": ScriptProfile(r"\p{Han}\p{Hiragana}\p{Katakana}", 0.4, 0.8),
    "other": ScriptProfile(r"\p{L}\p{M}", 0.2, 1.0),
}
SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
# Entropy is computed over windows of up to this many tokens, so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 100
# Each distinct word is tokenised once per block, so larger blocks save work.
BLOCK_BYTES = 4 * 2**20
WORD_BATCH_SIZE = 2**14

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
METRIC_COLUMNS = [
    "chars_per_token",
    "letters_per_token",
    "fallback_share",
    "token_entropy",
]

_SPACE = 1
_SYMBOL = 2
_DIGIT = 3
_FIRST_SCRIPT = 4


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, plus the allowed ranges around the medians for a text's language and script."""

    least_words: int = 50
    most_repeat_percent: int = 50
    chars_per_token_ratio: tuple[float, float] = (0.6, 3.0)
    least_letters_per_token_ratio: float = 0.75
    most_extra_fallback_share: float = 0.15
    least_entropy_ratio: float = 0.92


@cache
def _character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = [regex.escape(string.whitespace), regex.escape(SYMBOLS), r"\p{N}"]
    patterns += [script.letters for script in SCRIPTS.values()]
    classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, _SPACE))):
        for match in regex.finditer(f"[{pattern}]+", all_chars):
            classes[match.start() : match.end()] = class_id
    return classes


def _count_character_classes(text: str) -> np.ndarray:
    classes = _character_classes().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    return np.bincount(classes, minlength=_FIRST_SCRIPT + len(SCRIPTS))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(string.whitespace)]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Ragged) -> np.ndarray:
    """How many words of each text lie in a run of ``REPEAT_WORDS`` that it holds more than once."""
    windows, lengths = words.windows(REPEAT_NGRAM_SIZE)
    is_full_ngram = lengths == REPEAT_NGRAM_SIZE
    starts = windows.values[is_full_ngram]
    keys = windows.owners[is_full_ngram]
    radix = int(words.values.max(initial=0)) + 1
    for offset in range(REPEAT_NGRAM_SIZE):
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words.values[starts + offset]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])], None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return words.sums(is_repeated)


def _mean_token_entropy(tokens: Ragged) -> np.ndarray:
    """Return each text's mean Shannon entropy in bits over equal-sized windows. The last two windows may overlap."""
    lengths = tokens.lengths
    n_windows = -(-lengths // ENTROPY_WINDOW_TOKENS)
    text_idx = np.repeat(np.arange(len(tokens)), n_windows)
    window_sizes = np.minimum(lengths, ENTROPY_WINDOW_TOKENS)[text_idx]
    window_starts = np.minimum(
        (np.arange(len(text_idx)) - lengths_to_offsets(n_windows)[text_idx])
        * ENTROPY_WINDOW_TOKENS,
        lengths[text_idx] - window_sizes,
    )
    offsets = np.arange(ENTROPY_WINDOW_TOKENS, dtype=np.int32)
    # Pad short texts with unique values, which contribute nothing to the sum below.
    windows = tokens.values.take(
        (tokens.bounds[text_idx] + window_starts)[:, None] + offsets, mode="clip"
    )
    windows = np.sort(
        np.where(offsets < window_sizes[:, None], windows, -1 - offsets), axis=1
    )
    run_starts = np.flatnonzero(
        np.diff(windows, axis=1, prepend=-1 - ENTROPY_WINDOW_TOKENS)
    )
    run_lengths = np.diff(run_starts, append=windows.size)
    entropy = (
        np.log2(window_sizes)
        - np.bincount(
            run_starts // ENTROPY_WINDOW_TOKENS,
            run_lengths * np.log2(run_lengths),
            len(text_idx),
        )
        / window_sizes
    )
    return np.bincount(text_idx, entropy, len(tokens)) / np.maximum(n_windows, 1)


def _token_statistics(
    vocab_file: tuple[str, bytes], distinct_words: list[str], words: Ragged
) -> np.ndarray:
    """Return three rows with one value per text: token count, fallback token count and token entropy."""
    vocabulary = load_vocabulary(*vocab_file)
    batches = (
        distinct_words[start : start + WORD_BATCH_SIZE]
        for start in range(0, len(distinct_words) + 1, WORD_BATCH_SIZE)
    )
    word_tokens = Ragged.concat(*map(vocabulary.encode_words, batches))
    statistics = []
    for texts in words.split(8 * WORD_BATCH_SIZE):
        tokens = texts.expand(word_tokens)
        statistics.append(
            [
                tokens.lengths,
                tokens.sums(vocabulary.is_fallback[tokens.values]),
                _mean_token_entropy(tokens),
            ]
        )
    return np.hstack(statistics)


def _compute_block_metrics(
    files: list[tuple[str, bytes]], texts: pa.StringArray
) -> Columns:
    distinct_words, words = split_words(texts)
    # Converting Arrow strings to Python strings is many times faster via numpy.
    distinct_words, py_texts = (
        array.to_numpy(zero_copy_only=False).tolist()
        for array in (distinct_words, texts)
    )
    class_counts = np.array([_count_character_classes(text) for text in py_texts])
    word_chars = class_counts.sum(axis=1) - class_counts[:, _SPACE]
    alnum_chars = class_counts[:, _DIGIT:].sum(axis=1)
    n_tokens, n_fallback, entropy = np.stack(
        [_token_statistics(vocab_file, distinct_words, words) for vocab_file in files],
        axis=2,
    )
    n_tokens = np.maximum(n_tokens, 1)
    return {
        "n_words": words.lengths,
        "word_chars": word_chars,
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": [_count_duplicate_lines(text) for text in py_texts],
        "n_repeat_words": np.concatenate(
            [
                _count_repeated_ngram_words(texts)
                for texts in words.split(8 * WORD_BATCH_SIZE)
            ]
        ),
        "script": pa.array(list(SCRIPTS)).take(
            class_counts[:, _FIRST_SCRIPT:].argmax(axis=1)
        ),
        "chars_per_token": (word_chars[:, None] / n_tokens).tolist(),
        "letters_per_token": (alnum_chars[:, None] / n_tokens).tolist(),
        "fallback_share": (n_fallback / n_tokens).tolist(),
        "token_entropy": entropy.tolist(),
    }


def compute_quality_metrics(docs: DataFrame, vocabularies: Sequence[Path]) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``lang``, dominant ``script``, ``COUNT_COLUMNS`` and ``METRIC_COLUMNS``.

    ``vocabularies`` are ``.model`` or ``.tiktoken`` files; each metric is an array with one value per vocabulary.
    Words are split on ASCII whitespace, and ``letters_per_token`` counts only letters and digits.
    A null or missing ``lang`` becomes an empty string. All counts and metrics are zero for null or blank texts.
    """
    files = [(Path(path).suffix, Path(path).read_bytes()) for path in vocabularies]
    lang = whole_text(F.col("lang") if "lang" in docs.columns else F.lit(None)).alias(
        "lang"
    )
    metrics_schema = columns(
        script=STRING,
        **dict.fromkeys(COUNT_COLUMNS, LONG),
        **dict.fromkeys(METRIC_COLUMNS, ArrayType(DOUBLE)),
    )
    return derive_columns(
        select_keyed_texts(docs, lang),
        "text",
        partial(_compute_block_metrics, files),
        metrics_schema,
        BLOCK_BYTES,
    )


def _script_limit(field_name: str) -> Column:
    map_entries = [
        F.lit(value)
        for script, profile in SCRIPTS.items()
        for value in (script, getattr(profile, field_name))
    ]
    return F.create_map(*map_entries)[F.col("script")]


def _out_of_range_conditions(rules: QualityRules, vocab_idx: int) -> dict[str, Column]:
    chars, letters, fallback, entropy = (
        F.col(name)[vocab_idx] for name in METRIC_COLUMNS
    )
    medians = {name: F.col(f"usual_{name}")[vocab_idx] for name in METRIC_COLUMNS}
    min_chars, max_chars = (
        ratio * medians["chars_per_token"] for ratio in rules.chars_per_token_ratio
    )
    max_fallback = medians["fallback_share"] + rules.most_extra_fallback_share
    return {
        "chars_per_token": ~chars.between(
            F.greatest(min_chars, _script_limit("least_chars_per_token")), max_chars
        ),
        "letters_per_token": letters
        < rules.least_letters_per_token_ratio * medians["letters_per_token"],
        "fallback_share": fallback
        > F.least(max_fallback, _script_limit("most_fallback_share")),
        "token_entropy": entropy < rules.least_entropy_ratio * medians["token_entropy"],
    }


def assess_quality(
    docs: DataFrame, vocabularies: Sequence[Path], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the output of :func:`compute_quality_metrics` with the results of the quality checks.

    ``base_failed`` flags texts that are too short (including null) or too repetitive. ``out_of_band``
    lists the metrics that are out of range for every vocabulary, so poor coverage in one vocabulary cannot
    reject a text. ``kept`` is true if neither check fails; thresholds are inclusive. Medians are computed over
    all texts that pass the base rules, including duplicate rows. Texts without a language are
    compared within their script. Empty input produces empty output.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.least_words) | too_repetitive
    metrics = materialize(compute_quality_metrics(docs, vocabularies)).withColumn(
        "base_failed", base_failed
    )

    # Rounded metrics have low cardinality, so an exact median needs only a small histogram from each task.
    vocab_indices = range(len(vocabularies))
    group_keys = ["lang", "script"]
    median_exprs = [
        F.array(
            *[F.median(F.rint(100 * F.col(name)[i])) / 100 for i in vocab_indices]
        ).alias(f"usual_{name}")
        for name in METRIC_COLUMNS
    ]
    medians = materialize(
        metrics.filter(~F.col("base_failed")).groupBy(group_keys).agg(*median_exprs)
    )

    conditions_by_vocab = [_out_of_range_conditions(rules, i) for i in vocab_indices]
    violations = [
        F.when(
            reduce(
                operator.and_, [conditions[name] for conditions in conditions_by_vocab]
            ),
            name,
        )
        for name in METRIC_COLUMNS
    ]
    assessed = lookup_join(metrics, medians, group_keys, "left", spread_by=DOC_KEY)
    assessed = assessed.select(
        *metrics.columns, F.array_compact(F.array(*violations)).alias("out_of_band")
    )
    return assessed.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def drop_rejected(
    docs: DataFrame, vocabularies: Sequence[Path], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return exclude_by_keys(
        docs, assess_quality(docs, vocabularies, rules).filter(~F.col("kept"))
    )
