"""Near-duplicate detection with SimHash (Charikar, 2002), using single-wildcard variants of fingerprint segments.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` differ by at
most one bit in some segment, so they match on that segment once the bit is treated as a wildcard.

Duplicates do not cause skew. Fingerprints are deduplicated first, then bucketed by segment value.
Variants are indexed per bucket, so each variant joins at most two rows. Candidate bucket pairs are
verified in chunks of bounded size, and tasks emit only a spanning forest of the matching edges.

Joins where both sides grow with the corpus use a sort-merge hint. The planner estimates sizes from the
source files, even after an explode, and would otherwise choose a broadcast join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    select_one_per_key,
    exclude_by_keys,
)
from tillhouse.llm.ragged import Ragged, iter_batch_slices
from tillhouse.llm.tasks import Columns, derive_columns, map_partitions
from tillhouse.llm.words import split_words, utf8_bytes
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import lookup_join, shuffle_lookup_join
from tillhouse.schemas import LONG, columns
from tillhouse.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

CHUNK_FINGERPRINTS = 512
COMPARISON_BATCH_SIZE = 2**19
LINKS_PER_TASK = 2**20

BUCKET_KEY = ["segment", "value"]
EDGE_SCHEMA = columns(one=LONG, other=LONG)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _shingle_hashes(texts: pa.StringArray, shingle_words: int) -> Ragged:
    distinct_words, words = split_words(pc.ascii_lower(texts))
    delimited_words = utf8_bytes(
        pc.binary_join_element_wise(distinct_words, "", " ").take(words.values)
    )
    shingles, lengths = words.windows(shingle_words)
    starts = delimited_words.bounds[shingles.values]
    ends = delimited_words.bounds[shingles.values + lengths] - 1
    text_bytes = delimited_words.values.tobytes()
    hashes = (
        xxh64_intdigest(text_bytes[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return Ragged(np.fromiter(hashes, "<u8", len(starts)), shingles.bounds)


def _fingerprint_block(shingle_words: int, texts: pa.StringArray) -> Columns:
    hashes = _shingle_hashes(texts, shingle_words)
    bin_offsets = hashes.owners * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``DOC_KEY`` and 64-bit SimHash ``fingerprint`` of every row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased shingles.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts get fingerprint zero.
    """
    return derive_columns(
        select_keyed_texts(docs),
        "text",
        partial(_fingerprint_block, shingle_words),
        columns(fingerprint=LONG),
    )


def _fingerprint_segments(max_distance: int) -> Column:
    """Split the fingerprint into segments, each with its lowest bit offset, width and value."""
    n_segments = max_distance // 2 + 1
    bit_offsets = [64 * i // n_segments for i in range(n_segments + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(low).alias("segment"),
                F.lit(high - low).alias("width"),
                F.shiftrightunsigned(
                    F.shiftleft("fingerprint", 64 - high), 64 - high + low
                ).alias("value"),
            )
            for low, high in zip(bit_offsets, bit_offsets[1:])
        ]
    )


def _match_buckets(buckets: DataFrame) -> DataFrame:
    """Return bucket pairs that share a variant, plus a self-pair for each bucket with multiple fingerprints."""
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("wildcard"))
    variants = buckets.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    variants = variants.withColumn("variant", F.col("value").bitwiseOR(bit_mask))
    join_keys = ["variant", "segment", "wildcard"]
    with_bit_set = variants.filter(F.col("variant") == F.col("value")).select(
        *join_keys, "chunks"
    )
    with_bit_unset = variants.filter(F.col("variant") != F.col("value")).select(
        *join_keys, F.col("chunks").alias("others")
    )
    neighbours = with_bit_set.join(with_bit_unset.hint("merge"), join_keys).select(
        "segment",
        F.col("variant").alias("value"),
        "chunks",
        F.col("variant").bitwiseXOR(bit_mask).alias("other"),
        "others",
    )
    return neighbours.union(
        buckets.filter(F.col("size") > 1).select(
            "segment", "value", "chunks", "value", "chunks"
        )
    )


def _build_candidate_chunks(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs of fingerprint chunks (``members``, ``other_members``) that cover every near-duplicate pair."""
    segments = distinct_fingerprints.select(
        "fingerprint", F.inline(_fingerprint_segments(max_distance))
    )
    bucket_sizes = segments.groupBy(*BUCKET_KEY, "width").agg(
        F.count("*").alias("size")
    )
    buckets = materialize(
        bucket_sizes.withColumn("chunks", F.ceil(F.col("size") / CHUNK_FINGERPRINTS))
    )
    oversized_buckets = materialize(
        buckets.filter(F.col("chunks") > 1).select(*BUCKET_KEY, "chunks")
    )
    chunk_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1))).alias(
        "chunk"
    )
    chunks = lookup_join(
        segments, oversized_buckets, BUCKET_KEY, "left", spread_by=["fingerprint"]
    )
    chunks = chunks.groupBy(*BUCKET_KEY, chunk_id).agg(
        F.collect_list("fingerprint").alias("members")
    )
    other_chunks = chunks.toDF("segment", "other", "other_chunk", "other_members")
    return (
        _match_buckets(buckets)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .join(chunks.hint("merge"), [*BUCKET_KEY, "chunk"])
        .withColumn("other_chunk", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .filter(
            (F.col("value") != F.col("other"))
            | (F.col("chunk") <= F.col("other_chunk"))
        )
        .join(other_chunks.hint("merge"), ["segment", "other", "other_chunk"])
        .select("members", "other_members")
    )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return an edge from each non-root node to the root (smallest node) of its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return {"one": nodes[is_leaf], "other": nodes[roots[is_leaf]]}


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        chunk_sizes = [members.value_lengths().to_numpy() for members in batch.columns]
        for batch_slice in iter_batch_slices(
            chunk_sizes[0] * chunk_sizes[1], COMPARISON_BATCH_SIZE
        ):
            members, other_members = map(Ragged.from_arrow, batch[batch_slice].columns)
            dst = other_members.take(members.owners)
            src = np.repeat(members.values, dst.lengths)
            within_distance = (
                np.bitwise_count((src ^ dst.values).view(np.uint64)) <= max_distance
            )
            yield _to_star_edges(src[within_distance], dst.values[within_distance])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in edge_buffer) >= LINKS_PER_TASK:
            yield _to_star_edges(*np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _to_star_edges(*np.hstack(edge_buffer))


def cluster_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each fingerprint that has a near duplicate, with the ``root`` of its connected component."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    edges = materialize(
        map_partitions(
            _build_candidate_chunks(distinct_fingerprints, max_distance),
            partial(_verify_candidates, max_distance),
            EDGE_SCHEMA,
        )
    )
    # Contracting as many edges as fit in one task avoids most of the subsequent shuffle rounds.
    coalesced_edges = edges.coalesce(max(1, math.ceil(edges.count() / LINKS_PER_TASK)))
    leaves = find_component_roots(
        map_partitions(coalesced_edges, _contract_edges, EDGE_SCHEMA), "one", "other"
    )
    return leaves.union(leaves.select("root").distinct().select("root", "root")).toDF(
        "fingerprint", "root"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``DOC_KEY``, ``fingerprint``, ``component_id`` (the component's smallest
    id) and ``representative``, which flags the document with that id. Null and blank texts share
    fingerprint zero. Null ids sort last, ties on id are broken by the smaller text hash, and
    duplicate rows get identical results. Empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    clustered = distinct_fingerprints.join(
        cluster_fingerprints(distinct_fingerprints, max_distance).hint("merge"),
        "fingerprint",
        "left",
    )
    duplicates = clustered.filter(F.isnotnull("root") | (F.col("rows") > 1))
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    min_key_by_root = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    representatives = shuffle_lookup_join(
        duplicates.drop("first"), min_key_by_root, ["root"], spread_by=["fingerprint"]
    ).drop("root")
    representative_key = F.coalesce("first", sort_key)
    return shuffle_lookup_join(
        fingerprints,
        materialize(representatives),
        ["fingerprint"],
        "left",
        spread_by=DOC_KEY,
    ).select(
        *DOC_KEY,
        "fingerprint",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == sort_key).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per :func:`cluster_near_duplicates` component, even if that row is duplicated."""
    key_counts = (
        cluster_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, "representative")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("representative") | (F.col("count") > 1))
    )
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    duplicated_representatives = duplicate_keys.filter("representative")
    return (
        unique_docs
        if duplicated_representatives.isEmpty()
        else unique_docs.union(select_one_per_key(docs, duplicated_representatives))
    )
