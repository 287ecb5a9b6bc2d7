import itertools
import random

import numpy as np
import pytest
import xxhash

from evenkeel.llm import queries, simhash
from evenkeel.llm.components import EDGE_SCHEMA, connected_components
from evenkeel.llm.kernels.fingerprints import SegmentRing
from evenkeel.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components_reference(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_components(texts):
    fingerprints = list(map(fingerprint_by_hand, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    labels = connected_components_reference(range(len(texts)), edges)
    return [(doc_id, fingerprints[doc_id], label) for doc_id, label in labels.items()]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_probes_and_pruning_have_no_false_negatives(max_distance):
    ring = SegmentRing(max_distance)
    bits = [1 << bit for bit in range(64)]
    bit_combinations = (
        itertools.combinations(bits, n) for n in range(max_distance + 1)
    )
    unmatched = np.fromiter(map(sum, itertools.chain(*bit_combinations)), np.uint64)
    for start, mask in ring.probes():
        candidates = np.flatnonzero(unmatched & np.uint64(mask) == 0)
        unmatched = np.delete(
            unmatched, candidates[ring.viable(unmatched[candidates], start)]
        )
    assert not len(unmatched)


def test_chain_filter_prunes_candidates_that_share_a_segment():
    second_segment_bit = 1 << 16
    third_segment_bit = 1 << 32
    differences = np.array(
        [
            second_segment_bit + third_segment_bit,
            3 * second_segment_bit,
            second_segment_bit + 3 * third_segment_bit,
            1,
        ],
        np.uint64,
    )
    assert SegmentRing(3).viable(differences, start=0).tolist() == [0]


@pytest.mark.parametrize(("max_distance", "bucket_part"), [(3, 512), (3, 8), (5, 16)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, max_distance, bucket_part
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noise_bits = [1 << bit for bit in range(0, 64, 3)]
    flip_masks = (sum(rng.sample(noise_bits, rng.randint(0, 9))) for _ in range(900))
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    similar_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_similarity_edges(df, max_distance, bucket_part).collect()
    assert connected_components_reference(
        fingerprints, edges
    ) == connected_components_reference(fingerprints, similar_pairs)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(path),
        *[(999, n) for n in range(300, 700)],
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    result_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=200
    )
    expected = connected_components_reference(itertools.chain(*edges), edges)
    assert sorted(result_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_handles_edge_cases_long_texts_and_many_duplicates(spark):
    long_text = generate_text(20_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        long_text[:200],
        *["a copy"] * 400,
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "first", "root"
    )
    actual = sorted(simhash.find_near_duplicates(df).collect())
    assert [
        (doc_id, fingerprint % 2**64, label) for doc_id, fingerprint, label in actual
    ] == expected_components(texts)
    assert simhash.drop_near_duplicates(df.limit(0)).collect() == []


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    input_rows = [
        (2, "a"),
        (1, "A"),
        (1, "A"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
    ]
    ids, texts = zip(*input_rows, (7, None), (8, ""))
    df = with_conflicting_columns(
        make_documents(spark, texts, ids), "fingerprint", "count", "stays"
    )
    deduplicated = simhash.drop_near_duplicates(df).collect()
    pairs = sorted((row[:2] for row in deduplicated), key=str)
    assert pairs == [(1, "A"), (1, "b"), (7, None), (None, "c")]
    assert set(deduplicated) <= set(df.collect())


def test_query_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    expected = expected_components(
        collect_ordered_by_id(DOCUMENTS.read(spark, data_dir), "text")
    )
    actual = sorted(queries.simhash_components(spark, data_dir).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in expected
    ]
