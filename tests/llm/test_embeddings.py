import numpy as np

from shelfmargin.llm.dedup.embedding_recall import (
    count_exact_links,
    compute_link_recall,
)
from shelfmargin.llm.dedup.embeddings import embedding_components
from shelfmargin.llm.dedup.lattice import LatticeTables, nearest_e8, roots
from shelfmargin.session import create_small_df
from tests.llm.graphs import reference_connected_components
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<float>, node int, vector int"
    return create_small_df(spark, [(*row, None, 1) for row in rows], schema)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_e8(points)
    assert roots().shape == (240, 8) and ((roots() ** 2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ roots().T).max() <= 1


def test_index_matches_pairs_at_threshold_and_separates_orthogonal_vectors():
    rng = np.random.default_rng(1)
    index = LatticeTables()
    vectors = l2_normalize(rng.normal(size=(1000, 64)))

    def compute_collision_rate(others):
        cells = [
            (index.cells(vectors, n), index.cells(others, n))
            for n in range(index.tables)
        ]
        return np.any(
            [(left == right[:, :1]).any(axis=1) for left, right in cells], axis=0
        ).mean()

    assert compute_collision_rate(rotate_to_cosine(rng, vectors, 0.95)) >= 0.97
    assert compute_collision_rate(rotate_to_cosine(rng, vectors, 0.0)) <= 0.002


def test_links_match_brute_force_with_tiled_cells(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(60, 64)))
    chain = [centres[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    cluster = rotate_to_cosine(rng, np.tile(centres[0], (70, 1)), 0.995)
    near = rotate_to_cosine(rng, centres[2:20], 0.98)
    far = rotate_to_cosine(rng, centres[20:40], 0.949)
    vectors = np.vstack([centres, chain, cluster, cluster[:5], near, far]).astype(
        np.float32
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(ids, adjacency)
    expected = zip(
        ids, (adjacency.sum(axis=1) - 1).tolist(), components, np.equal(ids, components)
    )
    result_df = embedding_components(
        make_embeddings_df(spark, zip(ids, vectors.tolist())), tile_side=16
    )
    assert_same_rows(result_df.collect(), expected)


def test_recall_uses_exact_blockwise_link_counts(spark):
    rng = np.random.default_rng(3)
    centres = np.tile(l2_normalize(rng.normal(size=(7, 16))), (12, 1))
    vectors = rotate_to_cosine(rng, centres, 0.975).astype(np.float32)
    unit_vectors = l2_normalize(vectors.astype(float))
    exact_counts = [
        *enumerate(((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1).tolist())
    ][::5]
    edge_cases = [
        (None, vectors[0].tolist()),
        (100, None),
        (105, [0.0] * 16),
        *[(-5, [1.0])] * 2,
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *edge_cases]
    )
    counts_df = count_exact_links(embeddings_df, every=5, block_rows=8)
    assert_same_rows(counts_df.collect(), [*exact_counts, (-5, 1), (-5, 1)])

    detected_df = create_small_df(
        spark, [*exact_counts, (1, 1000)], "vec_id long, n_links long"
    )
    num_links = sum(count for _, count in exact_counts)
    assert compute_link_recall(embeddings_df, detected_df, every=5) == num_links / (
        num_links + 2
    )
    assert compute_link_recall(make_embeddings_df(spark, []), detected_df) is None


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    cases = [
        *[(n, vector, 0, n, True) for n, vector in enumerate(invalid_vectors * 2, 100)],
        (1, [1e30, 2e30], 3, 1, True),
        (2, [1e-30, 2e-30], 3, 1, False),
        *[(3, [1.0, 2.0], 3, 1, False)] * 2,
        (3, [-1.0, -2.0], 0, 1, False),
        (4, [1.0, 2.0, 0.0], 0, 4, True),
        (None, [1.0, 2.0], 0, None, True),
    ]
    result_df = embedding_components(
        make_embeddings_df(spark, [case[:2] for case in cases])
    )
    assert_same_rows(
        result_df.collect(), [(vec_id, *rest) for vec_id, _, *rest in cases]
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(make_embeddings_df(spark, [])).collect() == []
