"""Test SimHash grouping against an all-pairs comparison, using synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from smogmill.llm import queries
from smogmill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    lower_ascii,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

NEAR_DUPLICATES = [
    (n, generate_text(n % 4, 900) + generate_text(100 + n, n // 4)) for n in range(40)
]


def compute_reference_simhash(text):
    words = lower_ascii(text).encode().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_close_pairs(fingerprints, max_distance=2):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(fingerprints, find_close_pairs(fingerprints))

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[fingerprint] and i is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_groups_match_all_pairs_comparison(spark, tmp_path, small_dir):
    corpus_rows = [
        (1000 + i, text)
        for i, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    rows = [
        *NEAR_DUPLICATES,
        *EDGE_CASE_DOCUMENTS,
        *corpus_rows,
        (50, "Two\vWORDS"),
        (51, generate_text(9, 150_000)),
    ]
    actual = to_multiset(
        queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    )
    assert actual == brute_force_clusters(rows)
    assert (
        len({fingerprint for _, fingerprint, component in actual if component == 0}) > 1
    )


@pytest.mark.parametrize("distance, check_bits", [(0, 5), (2, 5), (2, 6), (3, 4)])
def test_edges_preserve_connected_components_for_any_differing_bit_positions(
    spark, tiny_batches, distance, check_bits
):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(5):
            bit_positions = rng.choice([range(64), [0, 1, 31, 32, 62, 63]])
            value ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4))
            )
            fingerprints.add(value - 2**63)
    input_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = build_fingerprint_edges(input_df, distance, check_bits).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {
        sum(1 << bit for bit in bits) for bits in combinations(range(40), 2)
    }
    edges_df = build_fingerprint_edges(
        create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    )
    assert edges_df.count() < len(find_close_pairs(fingerprints)) / 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *NEAR_DUPLICATES,
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, "a hot text") for n in range(50)),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "count", "minimum"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    representatives = {
        (i, fingerprint)
        for i, fingerprint, component in brute_force_clusters(rows)
        if i == component
    }
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (i,) for i, _ in representatives
    )
    assert find_near_duplicate_groups(input_df).count() == len(rows)
