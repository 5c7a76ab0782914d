"""Test whitening against arbitrary-precision integer arithmetic and a singular value decomposition."""

import math

import numpy as np
import pytest

from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm import whitening
from tillhouse.llm.queries import read_corpus, whitened_embeddings
from tillhouse.llm.whitening import (
    WhiteningModel,
    bit_sliced_scatter,
    fit_whitening,
    identity_error,
    compute_scatter_matrix,
    whiten,
)


def _vectors(spark, rows):
    return create_local_df(
        spark, enumerate(rows), "vec_id bigint, vector array<bigint>"
    )


def _reference_scatter_matrix(block):
    augmented = np.insert(block, 0, 1, axis=1).astype(object)
    return augmented.T @ augmented


def _assert_matches_brute_force(result_df, embeddings):
    finite_embeddings = [
        (vec_id, vector)
        for vec_id, vector in embeddings
        if np.isfinite(np.array(vector, float)).all()
    ]
    points = np.array(
        [
            [math.floor(256 * entry) for entry in vector]
            for _, vector in finite_embeddings
        ]
    )
    distinct_points = np.unique(points, axis=0)
    n = len(distinct_points)
    mean = distinct_points.mean(axis=0)
    _, stddevs, axes = np.linalg.svd(
        (distinct_points - mean) / math.sqrt(n), full_matrices=False
    )
    deviations = ((n * points - distinct_points.sum(axis=0)) ** 2).sum(axis=1)

    rows = to_sorted_tuples(result_df)
    expected_exact = [
        (vec_id, c, n, deviation)
        for (vec_id, _), deviation in zip(finite_embeddings, deviations, strict=True)
        for c in range(1, 5)
    ]
    assert [row[:4] for row in rows] == expected_exact
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, -1, 4
    )
    expected = (points - mean) @ axes[:4].T / stddevs[:4]
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    np.testing.assert_allclose(
        explained, np.tile(stddevs[:4] ** 2 / (stddevs**2).sum(), (len(points), 1))
    )
    assert len(np.unique(errors)) == 1
    assert errors.max() < 1e-12


def test_sample_embeddings_match_brute_force(spark, larger_sample_dir):
    embeddings = to_sorted_tuples(
        read_corpus(spark, larger_sample_dir, "embeddings"), "vec_id", "embedding"
    )
    _assert_matches_brute_force(
        whitened_embeddings(spark, larger_sample_dir), embeddings
    )


def test_counts_duplicates_once_and_excludes_invalid_vectors(spark, tmp_path):
    valid_vectors = (
        np.random.default_rng(0)
        .normal(3, [1, 2, 3, 4, 5], (60, 5))
        .astype(np.float32)
        .tolist()
    )
    invalid_vectors = [
        None,
        [1.0, None, 0.0, 0.0, 0.0],
        [math.nan] * 5,
        [0.0, 0.0, 0.0, 0.0, -math.inf],
    ]
    embeddings = list(
        enumerate(valid_vectors + invalid_vectors + [valid_vectors[0]] * 30)
    )
    embeddings_df = create_local_df(
        spark, embeddings, "vec_id bigint, embedding array<float>"
    ).repartition(5)
    embeddings_df.selectExpr(
        "*", "1 AS vector", "1 AS whitened", "1 AS place"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    _assert_matches_brute_force(whitened_embeddings(spark, str(tmp_path)), embeddings)


@pytest.mark.parametrize("n_rows", [1, 63, 64, 200])
@pytest.mark.parametrize("bits", [0, 7, 20, 63])
def test_bit_sliced_scatter_is_exact(n_rows, bits):
    block = np.random.default_rng(bits).integers(-(2**bits), 2**bits, (n_rows, 5))
    assert (bit_sliced_scatter(block) == _reference_scatter_matrix(block)).all()


@pytest.mark.parametrize("outlier", [2**62 - 1, -(2**63)])
def test_outlier_adds_bit_planes_only_to_its_own_dimension(monkeypatch, outlier):
    original_and_popcounts = whitening._and_popcounts
    pair_counts = []

    def spy_and_popcounts(left, right):
        pair_counts.append(len(left) * len(right))
        return original_and_popcounts(left, right)

    monkeypatch.setattr(whitening, "_and_popcounts", spy_and_popcounts)
    block = np.random.default_rng(0).integers(-100, 100, (100, 64))
    bit_sliced_scatter(block)
    baseline = sum(pair_counts)
    block[7, 3] = outlier
    assert (bit_sliced_scatter(block) == _reference_scatter_matrix(block)).all()
    assert sum(pair_counts) - baseline < 1.3 * baseline


def test_sums_across_partitions_are_exact_beyond_128_bits(spark):
    block = np.random.default_rng(0).integers(-(2**63), 2**63, (300, 3))
    assert (
        compute_scatter_matrix(_vectors(spark, block.tolist()).repartition(7))
        == _reference_scatter_matrix(block)
    ).all()


def test_large_mean_does_not_reduce_precision(spark):
    block = np.random.default_rng(0).integers(-9, 9, (500, 4)) * [1, 2, 3, 4]
    base_df, shifted_df = (
        _vectors(spark, (block + offset).tolist()) for offset in (0, 2**50)
    )
    coordinates = [
        [
            row[1]
            for row in to_sorted_tuples(
                whiten(df, fit_whitening(df)), "vec_id", "whitened"
            )
        ]
        for df in (base_df, shifted_df)
    ]
    np.testing.assert_allclose(*coordinates, atol=1e-12)
    np.testing.assert_allclose(
        np.cov(np.transpose(coordinates[1]), bias=True), np.eye(4), atol=1e-12
    )


def test_identity_error_is_computed_on_input_rows(spark):
    block = np.random.default_rng(0).integers(-99, 99, (100, 3))
    model = fit_whitening(_vectors(spark, block.tolist()))
    assert identity_error(
        _vectors(spark, (2 * block + 7).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([None, []], [None, []]),
        ([[5, 7]], [[0, 0]]),
        ([[1, 1], [3, 3], None], [[-1, 0], [1, 0], None]),
        ([[], [0, 4], [0], [0, 4]], [[-1, 0], [1, 0], [-1, 0], [1, 0]]),
    ],
    ids=["no rows", "no entries", "one vector", "on a line", "padded"],
)
def test_zero_variance_components_whiten_to_zero(spark, rows, expected):
    vectors_df = _vectors(spark, rows)
    model = fit_whitening(vectors_df, 4)
    actual = [
        whitened
        for _, whitened in to_sorted_tuples(
            whiten(vectors_df, model), "vec_id", "whitened"
        )
    ]
    assert actual == [row and pytest.approx(row) for row in expected]
    assert identity_error(vectors_df, model) < 1e-12


def test_whitens_components_with_equal_variance(spark):
    vectors_df = _vectors(spark, [[1, 1], [1, -1], [-1, 1], [-1, -1]])
    model = fit_whitening(vectors_df)
    assert model.explained() == [0.5, 0.5]
    assert identity_error(vectors_df, model) < 1e-12


def test_deviation_is_exact_or_null_on_overflow(spark):
    for offset, expected in ((3, 9), (2**31, 2**62), (2**32, 2**64), (-(10**19), None)):
        vectors_df = _vectors(spark, [[2**62], [2**62 + offset]])
        assert (
            to_sorted_tuples(vectors_df.select(fit_whitening(vectors_df).deviation()))
            == [(expected,)] * 2
        )


def test_deviation_is_exact_for_a_trillion_vectors(spark):
    rng, n = np.random.default_rng(0), 10**12
    rows = rng.integers(-256, 256, (50, 64)).tolist()
    sums = rng.integers(-9 * n, 9 * n, 64).tolist()
    model = WhiteningModel(n, sums, np.zeros((64, 0)), np.zeros(0), 0.0)
    expected = [
        sum((n * x - total) ** 2 for x, total in zip(row, sums, strict=True))
        for row in rows
    ]
    result_df = _vectors(spark, [*rows, None]).select("vec_id", model.deviation())
    assert to_sorted_tuples(result_df) == list(enumerate([*expected, None]))


def test_query_returns_null_for_deviation_beyond_64_bits(spark, tmp_path):
    embeddings_df = create_local_df(
        spark, [(1, [0.0]), (2, [2.0**24])], "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert to_sorted_tuples(
        whitened_embeddings(spark, str(tmp_path)), "whitened", "deviation"
    ) == [(-1, None), (1, None)]


def test_preserves_rows_with_null_or_duplicate_ids(spark, odd_corpus_dir):
    rows = to_sorted_tuples(
        whitened_embeddings(spark, odd_corpus_dir),
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
    )
    assert rows == [
        (vec_id, 1, 2, 128**2, whitened)
        for vec_id, whitened in [(None, 1), (0, 1), (1, -1), (1, -1)]
    ]
