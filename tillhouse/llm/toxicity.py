"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic. To reduce
this bias, every labelled sentence with an identity term is paired with counterfactuals that name another
group, and any difference between their logits is penalised.

The model is a logistic regression on words and word prefixes. A text's score is the maximum over its passages,
and weights are non-negative, so neither length nor benign padding can mask an insult.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.llm.documents import select_texts
from tillhouse.llm.identity_terms import generate_counterfactuals
from tillhouse.llm.ragged import Ragged, lengths_to_offsets
from tillhouse.llm.ranking import top_rows
from tillhouse.llm.tasks import Columns, derive_columns, map_blocks
from tillhouse.llm.words import split_terms
from tillhouse.schemas import DOUBLE, INT, LONG, STRING, columns
from tillhouse.storage import materialize, scratch_scope

PASSAGE_WORDS = 250
STEM_LENGTHS = (4, 5, 6, 7)
THRESHOLD = 0.5
# Cap on the occurrences of a feature counted per text during feature selection.
MAX_TERM_FREQUENCY = 2

_SPARSE_VECTOR_SCHEMA = columns(features=ArrayType(INT), amounts=ArrayType(INT))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The three ``max_*`` limits cap the training data and do not apply to scoring."""

    max_examples: int = 20_000
    max_features: int = 2_000
    max_swap_kinds: int = 20_000
    # Minimum G statistic for a feature's association with the toxic class.
    least_evidence: float = 12.0
    pairing_penalty: float = 10.0
    sparsity_penalty: float = 0.5
    size_penalty: float = 0.05
    steps: int = 1_500


def _extract_word_features(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, Ragged]:
    """Return the features of the distinct words, each feature's word index, and each text as word indices."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    vocabulary, words = split_terms(cleaned)
    vocabulary = pc.utf8_lower(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    features = [vocabulary]
    word_indices = [np.arange(len(vocabulary))]
    for length in STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        stems = pc.utf8_slice_codeunits(vocabulary.take(word_indices[-1]), 0, length)
        features.append(pc.binary_join_element_wise(stems, "*", ""))
    return pa.concat_arrays(features), np.concatenate(word_indices), words


def _split_passages(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split each text evenly into one or more passages. Also return the index of each text's first passage."""
    counts = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    text_offsets = lengths_to_offsets(counts)[:-1]
    text_idx = np.repeat(np.arange(len(words)), counts)
    starts = (
        words.bounds[text_idx]
        + words.lengths[text_idx]
        * (np.arange(len(text_idx)) - text_offsets[text_idx])
        // counts[text_idx]
    )
    return Ragged(words.values, np.append(starts, len(words.values))), text_offsets


def _encode_known_features(
    texts: pa.StringArray, known: list[str]
) -> tuple[Ragged, Ragged]:
    """Return each text as word indices, and each word's features as indices into ``known``."""
    features, word_indices, words = _extract_word_features(texts)
    feature_ids = (
        pc.index_in(features, pa.array(known, pa.string())).fill_null(-1).to_numpy()
    )
    return words, Ragged.from_owners(
        feature_ids[feature_ids >= 0],
        word_indices[feature_ids >= 0],
        int(word_indices.max(initial=-1)) + 1,
    )


def _build_sparse_vectors(
    row_indices: np.ndarray, feature_ids: np.ndarray, values: np.ndarray, num_rows: int
) -> Columns:
    """Build one sparse vector per row, summing the ``values`` of duplicate features."""
    keys, inverse = np.unique(
        row_indices.astype(np.int64) << 32 | feature_ids, return_inverse=True
    )
    sums = np.bincount(inverse, values).astype(np.int32)
    keys, sums = keys[sums != 0], sums[sums != 0]
    offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=num_rows))
    return {
        "features": Ragged(keys.astype(np.int32), offsets).to_arrow(),
        "amounts": Ragged(sums, offsets).to_arrow(),
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with one weight per feature: a word, or a word prefix followed by ``*``."""

    weights: dict[str, float]
    bias: float

    def _passage_logits(
        self, texts: pa.StringArray
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        words, word_features = _encode_known_features(texts, list(self.weights))
        passages, text_offsets = _split_passages(words)
        features = passages.expand(word_features)
        weights = np.array(list(self.weights.values()))[features.values]
        return (
            features,
            self.bias + np.bincount(features.owners, weights, len(features)),
            text_offsets,
        )

    def _score(self, texts: pa.StringArray) -> Columns:
        _, logits, text_offsets = self._passage_logits(texts)
        return {"score": _sigmoid(np.maximum.reduceat(logits, text_offsets))}

    def worst_passages(self, texts: pa.StringArray) -> Columns:
        """Return the feature vector of each text's highest-scoring passage."""
        features, logits, text_offsets = self._passage_logits(texts)
        text_idx = Ragged(logits, np.append(text_offsets, len(logits))).owners
        top_passages = features.take(np.lexsort([-logits, text_idx])[text_offsets])
        return _build_sparse_vectors(
            top_passages.owners,
            top_passages.values,
            np.ones(len(top_passages.values)),
            len(texts),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above ``THRESHOLD``).

        The score depends only on the text, and null or empty texts get the minimum score. Rows are scored
        independently, even if their ids are null or duplicated. Empty input returns no rows.
        """
        scored_df = derive_columns(
            select_texts(docs), "text", self._score, columns(score=DOUBLE)
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int")
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their deduplicated (``text``, ``toxic``) rows."""
    valid_labels_df = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_priority = 1 / (F.shiftrightunsigned(F.xxhash64("doc_id"), 2) + 1)
    sampled_df = F.broadcast(
        top_rows(doc_labels_df, sample_priority, "doc_id", max_examples)
    )
    deduplicated_df = (
        select_texts(docs)
        .join(sampled_df, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return deduplicated_df.select("text", "toxic").distinct()


def _count_features(block: pa.RecordBatch) -> Columns:
    features, word_indices, words = _extract_word_features(block["text"])
    features = features.dictionary_encode()
    text_features = words.expand(
        Ragged.from_owners(features.indices.to_numpy(), word_indices, 0)
    )
    pairs = np.sort(text_features.owners << 32 | text_features.values)
    pairs = pairs[
        pairs != np.append(np.full(MAX_TERM_FREQUENCY, -1), pairs)[: len(pairs)]
    ]
    feature_ids = pairs.astype(np.int32)
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
    count = partial(np.bincount, minlength=len(features.dictionary))
    return {
        "feature": features.dictionary,
        "toxic": count(feature_ids[is_toxic]),
        "clean": count(feature_ids[~is_toxic]),
    }


def _select_features(
    examples: DataFrame, toxic_share: float, config: TrainingConfig
) -> dict[str, float]:
    """Return the features most strongly associated with the toxic class, mapped to their G statistics."""
    counts_df = map_blocks(
        examples,
        "text",
        _count_features,
        columns(feature=STRING, toxic=LONG, clean=LONG),
    )
    counts_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    total = F.col("toxic") + F.col("clean")

    def g_test_term(observed: Column, share: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (total * share))
        ).otherwise(0.0)

    g_statistic = g_test_term(F.col("toxic"), toxic_share) + g_test_term(
        F.col("clean"), 1 - toxic_share
    )
    candidates_df = counts_df.filter(F.col("toxic") > total * toxic_share).select(
        "feature", g_statistic.alias("evidence")
    )
    ranked_df = candidates_df.filter(
        F.col("evidence") >= config.least_evidence
    ).orderBy(F.desc("evidence"), "feature")
    return dict(ranked_df.limit(config.max_features).collect())


def _compute_feature_deltas(known: list[str], block: pa.RecordBatch) -> Columns:
    words, word_features = _encode_known_features(
        pa.concat_arrays([block["sentence"], block["swapped"]]), known
    )
    features = words.expand(word_features)
    is_swapped, pair_idx = np.divmod(features.owners, len(block))
    return _build_sparse_vectors(
        pair_idx, features.values, 1 - 2 * is_swapped, len(block)
    )


class _Rows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with each row's frequency weight in ``counts``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Rows":
        features, amounts = (
            Ragged.from_arrow(table[name].combine_chunks())
            for name in _SPARSE_VECTOR_SCHEMA.names
        )
        return cls(
            features.owners, features.values, amounts.values, table["count"].to_numpy()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.column], len(self.counts)
        )

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.column, self.value * (errors * self.counts)[self.row], num_features
        )

    def curvature(self, num_features: int, extra: float = 0.0) -> np.ndarray:
        """Return a per-weight upper bound on the curvature of half the squared error, for a safe step size."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.gradient(
            abs_matrix.times(np.ones(num_features)) + extra, num_features
        )


def _fit(
    passages: _Rows,
    labels: np.ndarray,
    swaps: _Rows,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the swaps' mean squared logit difference, using accelerated projected gradient descent."""
    pairing_weight = (
        config.pairing_penalty * passages.counts.sum() / max(swaps.counts.sum(), 1)
    )
    curvature = (
        passages.curvature(num_features, extra=1) / 4
        + pairing_weight * swaps.curvature(num_features)
        + config.size_penalty
    )
    curvature = np.append(
        curvature,
        (passages.counts * (passages.times(np.ones(num_features)) + 1)).sum() / 4,
    )
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    params = lookahead = np.zeros(num_features + 1)
    for step in range(config.steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(passages.times(weights) + bias) - labels
        gradient = passages.gradient(
            errors, num_features
        ) + pairing_weight * swaps.gradient(swaps.times(weights), num_features)
        gradient = gradient + config.sparsity_penalty + config.size_penalty * weights
        next_params = np.maximum(
            lookahead - np.append(gradient, errors @ passages.counts) / curvature,
            lower_bounds,
        )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a label in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. An id with multiple labels is toxic if any label is, and an id with multiple
    texts uses the first in sort order. Unless both classes are present, the result is a constant model that
    scores every text as the smoothed share of toxic examples. Training is deterministic.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, config.max_examples)
        )
        toxic_count, total_count = examples.select(
            F.count_if("toxic"), F.count("*")
        ).first()
        if toxic_count in (0, total_count):
            return ToxicityModel(
                {}, float(np.log((toxic_count + 0.5) / (total_count - toxic_count + 1)))
            )
        feature_scores = _select_features(examples, toxic_count / total_count, config)

        top_passages_df = derive_columns(
            examples,
            "text",
            ToxicityModel(feature_scores, 0.0).worst_passages,
            _SPARSE_VECTOR_SCHEMA,
        )
        passages = (
            materialize(top_passages_df.groupBy(*top_passages_df.columns).count())
            .orderBy(*top_passages_df.columns)
            .toArrow()
        )
        deltas_df = map_blocks(
            generate_counterfactuals(examples),
            "sentence",
            partial(_compute_feature_deltas, list(feature_scores)),
            _SPARSE_VECTOR_SCHEMA,
        )
        delta_counts_df = (
            deltas_df.groupBy(*_SPARSE_VECTOR_SCHEMA.names)
            .count()
            .orderBy(F.desc("count"), *_SPARSE_VECTOR_SCHEMA.names)
        )
        swaps = delta_counts_df.limit(config.max_swap_kinds).toArrow()

    weights, bias = _fit(
        _Rows.of(passages),
        passages["toxic"].to_numpy(),
        _Rows.of(swaps),
        len(feature_scores),
        config,
    )
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(feature_scores, weights.tolist())
            if weight
        },
        bias,
    )
