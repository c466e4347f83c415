import random

import numpy as np
import pytest

from lanternway.llm.grouping import compute_spanning_edges
from lanternway.llm.simhash import cluster_by_simhash
from lanternway.llm.vantage import (
    VantagePointTree,
    build_covering_spans,
    find_hamming_edges,
)
from tests.builders import make_df, collect_sorted
from tests.comparing import reference_connected_components
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def generate_clustered_points(rng, count):
    """Generate distinct 64-bit points, most within a small Hamming distance of another."""
    points = [0, 2**64 - 1]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        points.append(
            rng.choice([rng.getrandbits(64), *[rng.choice(points) ^ flip_mask] * 2])
        )
    return np.unique(np.array(points, np.uint64))


def find_close_pairs(points, max_distance):
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return set(zip(points[left].tolist(), points[right].tolist()))


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_vp_tree_matches_brute_force(distance):
    points = generate_clustered_points(random.Random(distance), 3000)
    matches = VantagePointTree(points, leaf_size=8).matches(points, distance)
    pairs = [pair for a, b in matches for pair in zip(a.tolist(), b.tolist())]
    assert sorted(pairs) == sorted(find_close_pairs(points, distance))


def test_vp_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = VantagePointTree(points)
    n_comparisons = sum(
        len(tree.leaves[leaf]) * len(queries) for leaf, queries in tree.reach(points, 4)
    )
    assert n_comparisons < 0.3 * len(points) ** 2


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5, 9, 64])
def test_vp_trees_over_covering_spans_match_brute_force(distance):
    points = generate_clustered_points(
        random.Random(distance), 3000 if distance < 64 else 100
    )
    trees = (
        VantagePointTree(points, leaf_size=4, span=span)
        for span in build_covering_spans(distance)
    )
    matches = (pairs for tree in trees for pairs in tree.matches(points, distance))
    pairs = {pair for a, b in matches for pair in zip(a.tolist(), b.tolist())}
    assert pairs == find_close_pairs(points, distance)


def test_comparisons_per_query_grow_slower_than_sqrt_n():
    def count_comparisons(n_points):
        points = np.random.default_rng(0).integers(0, 2**64, n_points, np.uint64)
        trees = [
            VantagePointTree(points, span=span) for span in build_covering_spans(4)
        ]
        leaf_visits = (
            (tree, *visit) for tree in trees for visit in tree.reach(points[:500], 4)
        )
        return sum(
            len(tree.leaves[leaf]) * len(queries) for tree, leaf, queries in leaf_visits
        )

    assert count_comparisons(2**18) < 4 * count_comparisons(2**14)


def test_leaf_size_is_bounded_when_span_bits_are_identical():
    points = (
        np.unique(np.random.default_rng(0).integers(0, 2**32, 5000, np.uint64)) << 32
    )
    tree = VantagePointTree(points, leaf_size=16, span=build_covering_spans(4)[0])
    assert max(map(len, tree.leaves)) <= 16


def test_spanning_edges_preserve_components_with_one_edge_per_non_root_node():
    left, right = np.random.default_rng(0).integers(0, 900, (2, 700))
    expected = reference_connected_components(zip(left.tolist(), right.tolist()))
    edges = list(
        zip(*(endpoints.tolist() for endpoints in compute_spanning_edges(left, right)))
    )
    assert edges == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("shards", [1, 24])
def test_preserves_components_across_shard_boundaries(spark, shards):
    points = generate_clustered_points(random.Random(shards), 3000)
    nodes = make_df(spark, "node BIGINT", zip(points.view(np.int64).tolist()))
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_sorted(find_hamming_edges(nodes, 4, shards))
    ]
    expected = reference_connected_components(
        (a, b) for a, b in find_close_pairs(points, 4) if a != b
    )
    assert reference_connected_components(edges) == expected


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, 300) for _ in range(12))]
    texts += [
        texts[-1].upper(),
        texts[-2] + " more",
        "less " + texts[-2],
        *[texts[-3]] * 30,
    ]
    texts.append(generate_prose(rng, 70_000))
    hashes = [plain.reference_simhash(text) for text in texts]
    doc_hashes = list(enumerate(hashes))
    roots = reference_connected_components(
        (a, b) for a, x in doc_hashes for b, y in doc_hashes if (x ^ y).bit_count() <= 4
    )
    assert collect_sorted(cluster_by_simhash(documents(spark, texts))) == [
        (doc_id, f"{value:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, value in doc_hashes
    ]
    assert roots[2] == 0 and roots[20] == roots[21] == 17


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A  B"), (None, "other words")]
    clusters = cluster_by_simhash(
        make_df(spark, "doc_id BIGINT, text STRING", rows), shingle_words=2
    )
    assert collect_sorted(clusters.drop("fingerprint")) == [
        (None, None, False),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
    ]


def test_empty_input_returns_empty_output(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
