"""Tests for the k-nearest-neighbour join, checked against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from regiocast.models.candidates import KNeighbours
from regiocast.models.examples import LabelledDataset
from regiocast.models.search import cross_validate
from regiocast.operators.geometry import CellTree, knn_brute_force, copies
from regiocast.operators.neighbours import MASK, NeighbourSearch
from regiocast.runtime import create_small_dataframe, written
from tests.brute_force import nearest
from tests.support import assert_same_rows, get_executed_plan

coordinates = st.sampled_from([0.0, 0.1, 1.0, -3.0, 1e-7, 1e6, 1e6 + 1e-3])
point_clouds = arrays(
    float, st.tuples(st.integers(1, 40), st.just(3)), elements=coordinates
)


def table(spark, vectors, id_col):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), f"{id_col} int, vector array<double>"
    )


def run(spark, queries, points, k, **options):
    search = NeighbourSearch(k, ["point"], ["query"], **options)
    return search.run(table(spark, queries, "query"), table(spark, points, "point"))


def join(spark, queries, points, k, **options):
    return run(spark, queries, points, k, **options).pairs


def brute_force_neighbours(queries, points, k):
    indices, distances = nearest(queries, points, k)
    return [
        (q, indices[q, n], distances[q, n], n + 1) for q, n in np.ndindex(indices.shape)
    ]


@settings(deadline=None, database=None)
@given(point_clouds, point_clouds, st.integers(1, 6))
def test_block_search_returns_nearest_points_and_breaks_ties_by_index(
    queries, points, k
):
    assert list(zip(*knn_brute_force(queries, points, k))) == brute_force_neighbours(
        queries, points, k
    )


@settings(deadline=None, database=None)
@given(point_clouds, point_clouds, st.integers(0, 5))
def test_cells_within_search_radius_contain_all_neighbours(queries, points, depth):
    tree = CellTree.single_cell(len(points), points.mean(axis=0), points.T @ points)
    for _ in range(depth):
        tree = tree.deepened(**tree.measure_children(points))
    indices, distances = nearest(queries, points, 3)
    batches = tree.other_cells(queries, distances[:, -1])
    extra_visits = [pair for rows, cells, *_ in batches for pair in zip(rows, cells)]
    visited = {*enumerate(tree.cell_of(queries)), *extra_visits}
    assert len(visited) == len(queries) + len(extra_visits)
    point_cells = tree.cell_of(points)
    assert {
        (q, point_cells[indices[q, n]]) for q, n in np.ndindex(indices.shape)
    } <= visited


@pytest.mark.parametrize("block_rows", [4096, 24])
def test_join_is_exact_with_skew_ties_and_outliers(spark, block_rows):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 12, (900, 3)) / 4
    queries = rng.normal(1, 1, (240, 3))
    points[::3], queries[::3] = 1.0, 1.0
    points[1], queries[1] = 1e6, -1e6
    pairs_df = join(spark, queries, points, 7, block_rows=block_rows)
    assert_same_rows(pairs_df, brute_force_neighbours(queries, points, 7))
    assert "NestedLoop" not in get_executed_plan(
        pairs_df
    ) and "Cartesian" not in get_executed_plan(pairs_df)


def test_copies_yields_bounded_batches():
    counts = np.array([0, 300_000, 2, 0, 300_000, 1])
    batches = list(copies(counts))
    row_indices, copy_indices = map(np.concatenate, zip(*batches))
    assert len(batches) == 3 and np.array_equal(
        row_indices, np.arange(6).repeat(counts)
    )
    assert np.array_equal(
        copy_indices, np.concatenate([np.arange(count) for count in counts])
    )


def test_masked_queries_share_one_index_with_duplicate_points(spark):
    points = np.random.default_rng(1).integers(0, 9, (600, 3)) / 4
    points[:200] = 1.0
    masks = np.arange(600) // 100 % 3
    queries = points[::7]
    queries_df = table(spark, queries, "query").selectExpr(
        "*", f"explode(array(0, 1, 2)) AS {MASK}"
    )
    points_df = table(spark, points, "point").selectExpr(
        "*", f"int(point DIV 100 % 3) AS {MASK}"
    )
    pairs_df = NeighbourSearch(4, ["point"], ["query", MASK], block_rows=32).join(
        queries_df, points_df
    )
    expected = [
        (query, mask, np.flatnonzero(masks != mask)[point], distance, rank)
        for mask in range(3)
        for query, point, distance, rank in brute_force_neighbours(
            queries, points[masks != mask], 4
        )
    ]
    assert_same_rows(pairs_df, expected)


def test_fraction_of_cells_visited_decreases_with_point_count(spark):
    rng = np.random.default_rng(2)
    visited_fractions = []
    for num_points in (1000, 16_000):
        points = rng.normal(size=(num_points, 5))
        queries = rng.normal(size=(200, 5))
        result = run(spark, queries, points, 5, block_rows=128)
        assert_same_rows(result.pairs, brute_force_neighbours(queries, points, 5))
        visited_fractions.append(sum(result.visits) / len(queries) / result.cells)
    assert len(result.visits) == 3 and visited_fractions[1] < visited_fractions[0] / 5


def test_search_is_exact_when_tree_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr("regiocast.operators.neighbours.MAX_TREE_BYTES", 300)
    points, queries = np.split(np.random.default_rng(3).normal(size=(330, 2)), [300])
    result = run(spark, queries, points, 3, block_rows=16)
    assert result.cells == 2
    assert_same_rows(result.pairs, brute_force_neighbours(queries, points, 3))


def test_join_handles_fewer_than_k_points_and_empty_inputs(spark):
    points = np.arange(10.0).reshape(5, 2)
    queries = np.array([[0.0, 0.5], [9.0, 9.0]])
    options = {"block_rows": 2, "recall": 0.5}
    assert_same_rows(
        join(spark, queries, points, 9, **options),
        brute_force_neighbours(queries, points, 9),
    )
    assert join(spark, queries, points[:0], 9, **options).isEmpty()
    assert join(spark, queries[:0], points, 9, **options).isEmpty()


def test_query_in_empty_cell_searches_other_cells(spark):
    points = np.ones((40, 2))
    queries = np.array([[9.0, 9.0], [-9.0, -9.0], [9.0, -9.0]])
    pairs_df = join(spark, queries, points, 8, block_rows=2)
    assert_same_rows(pairs_df, brute_force_neighbours(queries, points, 8))


@pytest.mark.parametrize("dimensions", [3, 20])
def test_approximate_search_meets_target_recall(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(4000, dimensions))
    queries = rng.normal(size=(900, dimensions))
    pairs_df = join(spark, queries, points, 5, recall=0.9, block_rows=128)
    pairs_df = pairs_df.toArrow().to_pandas()
    true_distance = np.linalg.norm(
        queries[pairs_df["query"]] - points[pairs_df.point], axis=1
    )
    kth_distance = nearest(queries, points, 5)[1][pairs_df["query"], -1]
    assert (pairs_df.groupby("query").point.nunique() == 5).sum() == len(queries)
    np.testing.assert_allclose(pairs_df.distance, true_distance)
    assert 0.9 <= np.mean(pairs_df.distance <= kth_distance) < 0.95


def test_search_with_large_blocks_is_exact_and_visits_few_cells(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 4, (30_000, 12)) / 2
    queries = rng.integers(0, 4, (60, 12)) / 2
    result = run(spark, queries, points, 7)
    assert_same_rows(result.pairs, brute_force_neighbours(queries, points, 7))
    assert sum(result.visits) <= 4 * len(queries)


def test_query_fan_out_does_not_grow_until_blocks_are_full(spark, monkeypatch):
    monkeypatch.setattr("regiocast.operators.neighbours._LEAST_BLOCK_ROWS", 128)
    points, queries = np.split(
        np.random.default_rng(5).normal(size=(10_100, 8)), [10_000]
    )
    small, large = (
        run(spark, queries, subset, 5) for subset in (points[:1000], points)
    )
    assert small.cells == large.cells == 16 and sum(large.visits) <= sum(small.visits)
    assert_same_rows(large.pairs, brute_force_neighbours(queries, points, 5))
    monkeypatch.setattr("regiocast.operators.neighbours._MOST_BLOCK_NUMBERS", 8000)
    assert run(spark, queries[:0], points, 5).cells == 32


@pytest.mark.parametrize(("count", "block_rows"), [(600, 100), (20_000, None)])
def test_queries_are_not_replicated_per_excluded_mask(spark, count, block_rows):
    rng = np.random.default_rng(6)
    points = rng.integers(0, 40, (count, 3)) / 4
    masks = rng.integers(0, 4, count)
    # Create a heavily duplicated point and a region where nearly all neighbours share a mask.
    points[:100], masks[points[:, 0] > 7] = 1.0, 2
    queries = points[:: count // 50]
    rows = zip(range(count), points.tolist(), masks.tolist())
    points_df = create_small_dataframe(
        spark, rows, f"point int, vector array<double>, {MASK} int"
    )
    search = NeighbourSearch(
        6, ["point"], ["query"], block_rows=block_rows, leave_out=[0, 2, 3]
    )
    result = search.run(table(spark, queries, "query"), points_df)
    expected = [
        (query, mask, np.flatnonzero(masks != mask)[point], distance, rank)
        for mask in search.leave_out
        for query, point, distance, rank in brute_force_neighbours(
            queries, points[masks != mask], 6
        )
    ]
    assert_same_rows(result.pairs, expected)
    assert result.visits[0] == len(queries)


def test_initial_radius_is_computed_without_ranking_all_points(monkeypatch):
    points, queries = np.split(np.random.default_rng(7).normal(size=(1051, 9)), [1001])
    expected = brute_force_neighbours(queries, points, 5)
    ranked_counts = []
    original_partition = np.partition

    def partition_spy(scores, *args, **kwargs):
        ranked_counts.append(scores.shape[1])
        return original_partition(scores, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_spy)
    assert list(zip(*knn_brute_force(queries, points, 5))) == expected
    assert max(ranked_counts) < len(points) / 10


def test_grouped_cross_validation_searches_once_per_row(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "id",
        "false AS is_test",
        "int(id DIV 10 % 5) AS fold",
        "sqrt(id) AS x",
        "sin(id) AS y",
    )
    results, original_run = [], NeighbourSearch.run
    monkeypatch.setattr(
        NeighbourSearch,
        "run",
        lambda *args: results.append(original_run(*args)) or results[-1],
    )
    [score] = cross_validate(
        LabelledDataset.of(df, ["id"], ["x"], "y"), [KNeighbours(3)]
    )
    assert [result.visits[0] for result in results] == [200]

    x = np.sqrt(np.arange(200))[:, None]
    y = np.sin(np.arange(200))
    folds = np.arange(200) // 10 % 5
    for fold, metrics in score.folds.items():
        indices, _ = nearest(x[folds == fold], x[folds != fold], 3)
        errors = y[folds != fold][indices].mean(axis=1) - y[folds == fold]
        assert metrics["mse"].held_out == pytest.approx(np.mean(errors**2))


def test_same_block_neighbours_are_not_materialized_or_shuffled(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id", "false AS is_test", "int(id % 5) AS fold", "sqrt(id) AS x", "sin(id) AS y"
    )
    written_dfs = []
    monkeypatch.setattr(
        "regiocast.operators.neighbours.written",
        lambda *args: written_dfs.append(written(*args)) or written_dfs[-1],
    )
    model = KNeighbours(19).fit(LabelledDataset.of(df, ["id"], ["x"], "y"))
    predictions_df = model.predict_for_each(df, [3, 19], leave_out=[0, 4])
    num_written = sum(
        written_df.selectExpr("explode(_nearest)").count() for written_df in written_dfs
    )
    assert 0 < num_written < 2000
    assert "hashpartitioning(id" not in get_executed_plan(predictions_df)

    x = np.sqrt(np.arange(2000))[:, None]
    y = np.sin(np.arange(2000))
    expected = []
    for fold, k in [(0, 3), (0, 19), (4, 3), (4, 19)]:
        is_train = np.arange(2000) % 5 != fold
        indices, distances = nearest(x, x[is_train], k)
        means = y[is_train][indices].mean(axis=1)
        expected += [
            (row, fold, k, means[row], distances[row, -1]) for row in range(2000)
        ]
    assert_same_rows(predictions_df, expected)


def test_few_distant_cell_visits_do_not_trigger_extra_search_round(spark):
    points, queries = np.split(np.random.default_rng(8).uniform(size=(4300, 3)), [4000])
    result = run(spark, queries, points, 9, block_rows=500)
    assert_same_rows(result.pairs, brute_force_neighbours(queries, points, 9))
    assert result.cells == 16 and len(result.visits) == 2


def test_join_deduplicates_queries_and_preserves_null_keys_and_extra_columns(spark):
    rows = [(1, 0.5, [3.25]), (1, 0.5, [3.25]), (None, None, [36.75])]
    queries_df = create_small_dataframe(
        spark, rows, "query int, `per 1.000` double, vector array<double>"
    )
    points_df = table(spark, np.arange(40.0)[:, None], "point")
    pairs_df = NeighbourSearch(1, ["point"], ["query"]).join(queries_df, points_df)
    assert_same_rows(pairs_df, [(1, 0.5, 3, 0.25, 1), (None, None, 37, 0.25, 1)])
