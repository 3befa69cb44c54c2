from itertools import product

import numpy as np
import pytest

from arrcast.llm import embedding_dedup, queries
from arrcast.llm.cover_tree import (
    LEAF_SIZE,
    MAX_RADIUS,
    CoverTree,
    find_similar_node_pairs,
    normalize_rows,
)
from arrcast.llm.embedding_dedup import find_embedding_groups, find_embedding_pairs
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    find_connected_components,
    sort_rows,
    get_component_min_ids,
    collect_sorted_tuples,
    add_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate vectors around a few centres, with noise ranging from well below to well above the match threshold."""
    rng = np.random.default_rng(seed)
    centres = normalize_rows(rng.normal(size=(6, dimensions)))
    noise_scale = rng.choice([1e-9, 0.02, 0.14, 0.2, 2], (count, 1)) / np.sqrt(
        dimensions
    )
    return centres[rng.integers(0, 6, count)] + noise_scale * rng.normal(
        size=(count, dimensions)
    )


def brute_force_similar_pairs(rows) -> list[tuple[int, int]]:
    """Return index pairs of similar rows by comparing all valid vectors with the same label and dimension."""
    indices_by_space = {}
    for idx, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and any(vector)
            and np.isfinite(vector).all()
        ):
            indices_by_space.setdefault((label, len(vector)), []).append(idx)
    edges = []
    for indices in indices_by_space.values():
        points = np.array([rows[idx][1] for idx in indices], np.longdouble)
        points /= np.sqrt((points * points).sum(axis=1, keepdims=True))
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(points @ points.T >= 0.98)
            if a != b
        ]
    return edges


def compute_expected_groups(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    edges = brute_force_similar_pairs(rows)
    neighbour_counts = np.bincount(
        np.array([a for a, _ in edges], int), minlength=len(rows)
    ).tolist()
    min_ids = get_component_min_ids(ids, find_connected_components(len(rows), edges))
    return sort_rows(
        (*row, row[0] is not None and row[0] == row[2])
        for row in zip(ids, neighbour_counts, min_ids)
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree(normalize_rows(make_clustered_vectors(0, 2000, 3)))
    stack, num_checked = [0], 0
    while stack:
        node = stack.pop()
        if tree.size[node] > LEAF_SIZE and tree.radius[node] > 1e-4:
            children = tree.children(np.array([node]))
            centres = tree.centres(children)
            cover_radius = min(
                2.0 ** np.ceil(np.log2(tree.radius[node])) / 2, MAX_RADIUS
            )
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                tree.start[children[0]] == tree.start[node]
                and tree.size[children].sum() == tree.size[node]
            )
            assert tree.radius[children].max() <= cover_radius < distances.min()
            stack.extend(children)
            num_checked += 1
    assert num_checked > 20


@pytest.mark.parametrize(
    "dimensions, one_tree", list(product((2, 8, 64), (True, False)))
)
def test_traversal_yields_each_similar_pair_once(dimensions, one_tree):
    points = normalize_rows(make_clustered_vectors(dimensions, 1200, dimensions))
    left = CoverTree(points[:700])
    right = left if one_tree else CoverTree(points[700:])
    pair_counts = np.zeros((700, len(right.order)), int)
    num_node_pairs = 0
    for nodes in find_similar_node_pairs(left, right, 0.98):
        for a, b in zip(*nodes):
            pair_counts[left.start[a] :, right.start[b] :][
                : left.size[a], : right.size[b]
            ] += 1
            num_node_pairs += 1
    expected = left.points @ right.points.T >= 0.98
    assert np.array_equal(
        *(
            (np.triu(pair_counts), np.triu(expected))
            if one_tree
            else (pair_counts, expected)
        )
    )
    assert num_node_pairs < pair_counts.sum()


@pytest.mark.parametrize("cell_vectors", [12, 2048])
def test_groups_match_brute_force_regardless_of_cell_size(
    spark, many_tasks, cell_vectors
):
    rows = [
        (vec_id, vector, vec_id % 5 // 4)
        for vec_id, vector in enumerate(make_clustered_vectors(1, 900, 6).tolist())
    ]
    rows += [(vec_id, *rows[7][1:]) for vec_id in range(900, 1350)]
    assert collect_sorted_tuples(
        find_embedding_groups(
            create_small_df(spark, rows, VECTOR_SCHEMA), cell_vectors=cell_vectors
        )
    ) == compute_expected_groups(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def spy_tile_pairs(memberships_df):
        captured_dfs.append(original_tile_pairs(memberships_df))
        return captured_dfs[-1]

    captured_dfs = []
    original_tile_pairs = embedding_dedup._tile_pairs
    monkeypatch.setattr(embedding_dedup, "_tile_pairs", spy_tile_pairs)
    points = np.random.default_rng(3).normal(size=(900, 32))
    points[::3] = 1 + 0.03 * points[::3]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(points.tolist())]
    assert collect_sorted_tuples(
        find_embedding_groups(
            create_small_df(spark, rows, VECTOR_SCHEMA), cell_vectors=20
        )
    ) == compute_expected_groups(rows)
    cluster_count, other_count = (
        captured_dfs[0].filter(f"first_id % 3 {op} 0").count() for op in ("=", ">")
    )
    assert cluster_count < 300 < other_count


def test_uniform_vectors_have_low_replication_and_high_dimensions_get_smaller_cells(
    spark,
):
    def build_memberships(count: int, dimensions: int):
        embedding_expr = (
            f"transform(sequence(1, {dimensions}), axis -> double(xxhash64(id, axis)))"
        )
        vectors_df = spark.range(count).selectExpr(
            "id AS vec_id", f"{embedding_expr} AS embedding", "0 AS label"
        )
        distinct_df = embedding_dedup._deduplicate_vectors(
            embedding_dedup._with_space_and_digest(vectors_df)
        )
        return embedding_dedup._build_cell_memberships(
            distinct_df, 0.98, embedding_dedup.VECTORS_PER_CELL, with_cores=True
        )

    assert (
        embedding_dedup._tile_pairs(build_memberships(32_000, 64)).count() < 3 * 32_000
    )
    assert set(collect_sorted_tuples(build_memberships(10, 4096), "cell_size")) == {
        (1024,)
    }


def test_pairs_match_brute_force(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(make_clustered_vectors(2, 400, 4).tolist())
    ]
    pairs = find_embedding_pairs(
        create_small_df(spark, [*rows, (400, *rows[0][1:])], VECTOR_SCHEMA),
        cell_vectors=10,
    ).collect()
    assert sorted(tuple(sorted(pair[:2])) for pair in pairs) == [
        (a, b) for a, b in brute_force_similar_pairs(rows) if a < b
    ]
    assert min(pair.cosine for pair in pairs) >= 0.98


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (None, [1e300, 1.9e299], 1),
        (-4, [1e-300, 3.9e-301], 1),
    ]
    rows += [(None, [0.0, 1.0], 1), (None, None, None)]
    actual = collect_sorted_tuples(
        find_embedding_groups(
            add_conflicting_columns(
                create_small_df(spark, rows, VECTOR_SCHEMA), "digest", "node", "kept"
            )
        )
    )
    assert actual == compute_expected_groups(rows) and (30, 2, -4, False) in actual


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_groups(create_small_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_report_on_sample_corpus(spark, larger_source_dir, sample_rows):
    expected = compute_expected_groups(
        sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_sorted_tuples(queries.embedding_duplicates(spark, larger_source_dir))
        == expected
    )
