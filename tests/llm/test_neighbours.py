"""Tests for nearest-neighbour search over tiles of int8-quantised vectors."""

import numpy as np
import pyarrow as pa
import pytest

from feedtide.llm.neighbours import cosine_bounds, find_nearest_neighbours, quantise
from feedtide.llm.queries import embedding_neighbours
from feedtide.llm.queries_sql import EMBEDDING_NEIGHBOURS_SQL
from tests.llm.support import assert_equals_sql, with_conflicting_columns
from tests.support import data_dir, rows


def vectors(spark, records):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table))


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors[:, None] * unit_vectors).sum(axis=2)


def test_embedding_neighbours_match_sql(spark):
    assert_equals_sql(
        embedding_neighbours(spark, data_dir("sf0.01")),
        EMBEDDING_NEIGHBOURS_SQL,
        data_dir("sf0.01"),
    )


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(dimension):
    matrix = np.random.default_rng(1).standard_t(3, (60, dimension))
    lower, upper = cosine_bounds(quantise(matrix), quantise(matrix))
    assert quantise(matrix).codes.dtype == np.int8
    assert (lower <= cosine_similarities(matrix)).all() and (
        cosine_similarities(matrix) <= upper
    ).all()
    assert np.median(upper - lower) < 0.15


def test_full_recall_across_tiles_with_duplicates_and_vectors_within_quantisation_error(
    spark,
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(600, 8))
    matrix[:200], matrix[200:300] = matrix[0], matrix[200] + rng.normal(
        0, 1e-3, (100, 8)
    )
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    exact = cosine_similarities(matrix)
    expected = [
        pytest.approx((query, rank, neighbour, exact[query, neighbour]), abs=1e-12)
        for query in range(0, 600, 7)
        for rank, neighbour in enumerate(
            sorted(set(range(600)) - {query}, key=lambda n: (-exact[query, n], n))[:4],
            1,
        )
    ]
    assert (
        rows(
            find_nearest_neighbours(
                vectors_df.filter("vec_id % 7 = 0"), vectors_df, 4, block_values=300
            )
        )
        == expected
    )


def test_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (-3, [-2.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    vectors_df = vectors(spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)])
    assert rows(find_nearest_neighbours(vectors_df, vectors_df, 5)) == [
        (-3, 1, 2, 0.0),
        (-3, 2, 1, -1.0),
        (1, 1, 2, 0.0),
        (1, 2, -3, -1.0),
        (2, 1, -3, 0.0),
        (2, 2, 1, 0.0),
    ]
    assert find_nearest_neighbours(vectors_df, vectors(spark, []), 5).collect() == []
    assert find_nearest_neighbours(vectors(spark, []), vectors_df, 5).collect() == []
