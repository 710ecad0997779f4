import math

import numpy as np
import pytest

from footfall.llm import plans
from footfall.llm.neighbours import ForestSettings, find_nearest_neighbours
from tests.llm.support import collect_as_dict, records, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result, vectors):
    """Assert that scores and ranks are correct, then return the mean recall@10."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    actual = sorted(tuple(row.values()) for row in records(result))
    recalls = []
    for query_id in {row[0] for row in actual}:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        _, ranks, neighbours, scores = zip(
            *(row for row in actual if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, neighbours)) == list(
            zip(scores, neighbours)
        )
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbours], rel=1e-12
        )
        expected = sorted(
            ids[ids != query_id], key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        recalls.append(len(set(expected) & set(neighbours)) / 10)
    return np.mean(recalls)


@pytest.mark.parametrize(
    "shape", ["sphere", "far clusters", "mixed lengths", "one hot vector"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "far clusters":
        points += 1000 + 3 * rng.standard_normal((20, 32))[rng.integers(0, 20, 3000)]
    elif shape == "mixed lengths":
        points *= rng.lognormal(0, 1, (3000, 1))
    elif shape == "one hot vector":
        points[::3] = points[0]
    vectors = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 50 = 0")
    result = find_nearest_neighbours(
        vectors, queries, 10, ForestSettings(shard_rows=1000)
    )
    assert recall(result, collect_as_dict(vectors, "vec_id", "embedding")) >= 0.95


def test_handles_edge_case_rows(spark):
    rows = [(0, [1, 0]), (5, [1, 1]), (4, [1, -1]), (2, [4, 4])]
    rows += [(3, [1, 0]), (3, [1, 0]), (3, [9, 9])]
    rows += [(6, None), (7, []), (8, [0, -0.0]), (9, [1, None]), (10, [1, math.nan])]
    rows += [(11, [-math.inf, 1]), (None, [1, 0]), (12, [1, 0, 0])]
    vectors = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 5")
    )
    actual = sorted(tuple(row.values()) for row in records(result))
    assert actual == [(0, 1, 3, 0.0), (0, 2, 4, 1.0), (0, 3, 5, 1.0), (0, 4, 2, 5.0)]
    assert records(find_nearest_neighbours(vectors.limit(0), vectors)) == []


def test_plan_finds_neighbours_for_every_hundredth_vector(spark, sample_dir):
    vectors = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    result = plans.find_vector_neighbours(spark, sample_dir)
    assert collect_as_dict(result, "query_id", "rank").keys() == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert recall(result, vectors) >= 0.9
