import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tests.running import create_isolated_session
from tillhouse.llm import jobs, simhash


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    components = []
    for current in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                ((current ^ member) % 2**64).bit_count() <= max_distance
                for member in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{current}.union(*adjacent)]
    return {
        fingerprint: component for component in components for fingerprint in component
    }


def assert_matches_reference(spark, data_dir):
    docs = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    components = brute_force_components([fingerprint for _, fingerprint in docs], 3)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other in docs
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in docs
    ]
    assert_same_rows(jobs.simhash_components(spark, data_dir).collect(), expected)


def test_sample_matches_reference(spark, shops):
    assert_matches_reference(spark, shops["medium"])


def test_edge_cases_and_large_clusters_with_broadcast_disabled(
    spark, tmp_path, no_broadcasts
):
    text = generate_text(400, 8)
    near_duplicates = [
        (1000 + i, text.upper() if i % 2 else f"{text} {generate_text(3, i)}")
        for i in range(300)
    ]
    assert_matches_reference(
        spark,
        write_tables(
            tmp_path, [*edge_case_documents(), *near_duplicates, (None, text)]
        ),
    )


def test_does_not_broadcast_variants_of_highly_compressed_corpus(
    tight_session, tmp_path
):
    docs = [(doc_id, f"note number {doc_id % 50_000}") for doc_id in range(50_010)]
    result_df = jobs.simhash_components(tight_session, write_tables(tmp_path, docs))
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        doc_id: doc_id % 50_000 for doc_id, _ in docs
    }


def test_does_not_broadcast_clusters_of_heavily_duplicated_corpus(spark, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.maxBroadcastTableSize": "2m"})
    docs = [(doc_id, f"note number {doc_id % 30_000}") for doc_id in range(60_000)]
    result_df = jobs.simhash_components(session, write_tables(tmp_path, docs))
    assert sorted(result_df.select("doc_id", "component_id").collect()) == [
        (doc_id, doc_id % 30_000) for doc_id, _ in docs
    ]


def test_empty_table(spark, tmp_path):
    assert_matches_reference(spark, write_tables(tmp_path))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_clustering_matches_brute_force_on_skewed_buckets_and_long_chains(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "CHUNK_FINGERPRINTS", 16)
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 50)
    rng = random.Random(distance)

    def random_bitmask(num_bits, width=64):
        return sum(1 << bit for bit in rng.sample(range(width), num_bits))

    unsigned = [
        random_bitmask(4, width=20) | random_bitmask(1) << 32 & 2**64 - 1
        for _ in range(400)
    ]
    for _ in range(600):
        unsigned.append(unsigned[-1] ^ random_bitmask(distance + (rng.random() < 0.1)))
    signed = {value - 2**64 * (value >= 2**63) for value in unsigned}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    result_df = simhash.cluster_fingerprints(fingerprints_df, distance)
    expected = [
        (value, min(component))
        for value, component in brute_force_components(signed, distance).items()
        if len(component) > 1
    ]
    assert_same_rows(result_df.collect(), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a = generate_text(60, 1)
    text_b = generate_text(60, 2)
    docs = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (7, None),
        (7, ""),
        (8, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(create_df(spark, docs))
    assert deduplicated_df.columns == create_df(spark, docs).columns
    assert_same_rows(
        [(row.doc_id, row.text or "") for row in deduplicated_df.collect()],
        [(3, text_a.upper()), (3, text_b), (7, "")],
    )
