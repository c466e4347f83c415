import numpy as np
import pytest

from lanternway.llm import pivots
from lanternway.llm.pivots import EXACT_INDEX, PivotIndexConfig, cluster_embeddings
from tests.builders import make_df, collect_sorted
from tests.comparing import reference_connected_components
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, sample a random unit vector with exactly this cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(spark, vectors, **options):
    df = with_conflicting_columns(make_df(spark, SCHEMA, enumerate(vectors.tolist())))
    return np.array(collect_sorted(cluster_embeddings(df, **options))).T


@pytest.mark.parametrize("dimensions", [64, 256])
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    base = l2_normalize(rng.normal(size=(3000, dimensions)))
    above = sample_vectors_at_cosine(rng, base[:1000], 0.9001)
    below = sample_vectors_at_cosine(rng, base[-500:], 0.8999)
    _, n_links, component, _ = collect_embedding_groups(
        spark, np.vstack([base, 3 * above, below])
    )
    matched = n_links[:1000] == 1
    assert matched.mean() >= 0.97
    assert n_links.sum() == 2 * matched.sum()
    assert (component[3000:4000][matched] == np.flatnonzero(matched)).all()


@pytest.mark.parametrize(
    "background, count", [(0.5, 10_000), (0.6, 40_000), (0.7, 10_000)]
)
def test_anisotropic_embeddings_keep_high_recall_and_bounded_replication(
    spark, monkeypatch, background, count
):
    rng = np.random.default_rng(count)
    replication_factors = []
    build_tiles = pivots._tiles
    residuals = l2_normalize(rng.normal(size=(count - 1000, 63)))
    residuals = np.vstack(
        [
            residuals,
            sample_vectors_at_cosine(
                rng, residuals[:1000], (0.9001 - background) / (1 - background)
            ),
        ]
    )
    vectors = np.column_stack(
        [np.full(count, background**0.5), (1 - background) ** 0.5 * residuals]
    )

    def tiles_spy(signatures, index):
        replication_factors.append(build_tiles(signatures, index).count() / count)
        return build_tiles(signatures, index)

    monkeypatch.setattr(pivots, "_tiles", tiles_spy)
    _, _, component, _ = collect_embedding_groups(spark, vectors)
    assert (component[-1000:] == component[:1000]).mean() >= 0.9
    assert replication_factors[0] <= 16


def test_exact_index_finds_all_matches_at_low_threshold(spark):
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(1500, 64)))
    _, n_links, _, _ = collect_embedding_groups(
        spark, vectors, threshold=0.4, index=EXACT_INDEX
    )
    assert n_links.tolist() == ((vectors @ vectors.T >= 0.4).sum(axis=1) - 1).tolist()


def test_dense_clusters_chains_and_duplicates_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(300, 32)))
    tight_centers, loose_centers = (
        np.repeat(base[:1], count, axis=0) for count in (300, 120)
    )
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.94))
    clusters = sample_vectors_at_cosine(
        rng, tight_centers, 0.997
    ), sample_vectors_at_cosine(rng, loose_centers, 0.95)
    vectors = rng.permutation(
        np.vstack([base, *clusters, *chain, *[base[2:3]] * 50, tight_centers[:9]])
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = reference_connected_components(
        zip(*(indices.tolist() for indices in np.nonzero(adjacency)))
    )
    ids, n_links, component, is_kept = collect_embedding_groups(
        spark, vectors, index=PivotIndexConfig(block_size=48)
    )
    assert (n_links == adjacency.sum(axis=1) - 1).all()
    assert component.tolist() == [roots[vec_id] for vec_id in ids]
    assert (is_kept == (component == ids)).all()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [*enumerate(invalid), (20, [1e-200, 0.0]), (21, [1e200]), (21, [1e200])]
    rows += [(None, [2.0, 0.1]), (30, [0.0, 1.0, 3.0, 0.0]), (31, [0.0, 0.0, 3.0, 1.0])]
    assert collect_sorted(cluster_embeddings(make_df(spark, SCHEMA, rows))) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_sorted(cluster_embeddings(make_df(spark, SCHEMA, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)


def test_oversized_vectors_are_fully_verified_without_padding_others(spark):
    rng = np.random.default_rng(11)
    base, (oversized, noise) = rng.normal(size=(5000, 48)), rng.normal(
        size=(2, 300_000)
    )
    outliers = [
        oversized,
        oversized + 0.2 * noise,
        np.r_[oversized[:100_000], noise[100_000:]],
        np.r_[base[3], 1e-3 * noise],
        np.r_[base[4], -noise],
    ]
    rows = enumerate(vector.tolist() for vector in [*base, *outliers])
    result = cluster_embeddings(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )
    matched = collect_sorted(
        result.filter("n_links > 0"), "vec_id", "n_links", "component_id"
    )
    assert matched == [(3, 1, 3), (5000, 1, 5000), (5001, 1, 5000), (5003, 1, 3)]


def test_recall_at_threshold_after_dimensionality_reduction(spark):
    rng = np.random.default_rng(12)
    n_pairs = 200
    cosine = 0.9001
    vectors = list(rng.normal(size=(5000, 48)))
    for _ in range(n_pairs):
        base, orthogonal = np.linalg.qr(rng.normal(size=(900, 2)))[0].T
        vectors += [base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal]
    rows = enumerate(vector.tolist() for vector in vectors)
    result = cluster_embeddings(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )
    duplicates = collect_sorted(result.filter("NOT kept"), "vec_id", "component_id")
    assert all(
        vec_id == root + 1 and root % 2 == 0 and root >= 5000
        for vec_id, root in duplicates
    )
    assert len(duplicates) >= 0.9 * n_pairs
