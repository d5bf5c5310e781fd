import math

import numpy as np
import pytest

from evenhand.llm import queries
from evenhand.llm.bit_sliced import compute_exact_scatter
from evenhand.llm.whitening import fit_whitening
from tests.helpers import as_pandas
from tests.llm.corpora import read_parquet_rows, with_conflicting_columns


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force(vectors, n_components):
    """Return the distinct count, deviations, whitened components and explained variance ratios, using an SVD."""
    quantized = np.array(
        [[math.floor(256 * entry) for entry in vector] for vector in vectors], object
    )
    distinct = np.array(list(set(map(tuple, quantized))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    _, singular_values, axes = np.linalg.svd(
        ((n * distinct - sums) / n).astype(float), full_matrices=False
    )
    whitened = (
        ((n * quantized - sums) / n).astype(float)
        @ axes[:n_components].T
        / singular_values[:n_components]
        * n**0.5
    )
    return (
        n,
        ((n * quantized - sums) ** 2).sum(axis=1).tolist(),
        whitened,
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def assert_same_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9
    )


def test_query_matches_brute_force(spark, data_root):
    rows = sorted(
        read_parquet_rows(data_root / "sf0.001", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    n, deviations, whitened, explained = brute_force(
        [row["embedding"] for row in rows], 4
    )
    result = queries.whiten_embeddings(spark, str(data_root / "sf0.001"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = as_pandas(result.orderBy("vec_id", "component"))
    assert set(actual.n) == {n} and actual.deviation[::4].tolist() == deviations
    assert (
        actual.component.tolist() == [1, 2, 3, 4] * len(rows)
        and actual.identity_error.max() < 1e-12
    )
    np.testing.assert_allclose(actual.explained[:4], explained)
    assert_same_up_to_signs(actual.whitened.to_numpy().reshape(-1, 4), whitened)


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], queries.SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whiten_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("bound", [2, 2**20, 2**63])
def test_bit_sliced_scatter_matrix_is_exact_at_any_magnitude(spark, bound):
    values = np.random.default_rng(1).integers(-bound, bound, (333, 5)).astype(object)
    scatter = compute_exact_scatter(
        spark.createDataFrame(zip(values.tolist()), "x array<long>").repartition(4), 5
    )
    sums = values.sum(axis=0)
    assert scatter.count == 333 and (scatter.sums == sums).all()
    assert (scatter.centred == 333 * values.T @ values - np.outer(sums, sums)).all()


def test_handles_invalid_vectors_duplicates_and_large_mean(spark):
    valid_vectors = (
        np.random.default_rng(2).normal(size=(70, 3)) * [1, 2, 3] + 1e12
    ).tolist()
    valid_vectors += [valid_vectors[0]] * 50
    df = make_embeddings_df(
        spark,
        [*valid_vectors, None, [1.0, None, 1.0], [math.nan] * 9, [1.0, 1.0, -math.inf]],
    )
    whitening = fit_whitening(with_conflicting_columns(df, "x", "whitened"))
    actual = as_pandas(
        whitening.apply(with_conflicting_columns(df, "x", "whitened")).orderBy("vec_id")
    )
    n, deviations, whitened, _ = brute_force(valid_vectors, 3)
    assert (
        whitening.count == n == 70
        and actual.deviation.tolist() == deviations
        and set(actual.x) == {"clutter"}
    )
    assert_same_up_to_signs(np.stack(actual.whitened), whitened)
    assert whitening.identity_error() < 1e-12


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    df = make_embeddings_df(spark, [[1.0], [1.0, 0.0, 0.0], [], [2.0, 0.0]])
    whitening = fit_whitening(df, components=4)
    assert whitening.count == 3 and whitening.explained.tolist() == [1.0]
    whitened = np.stack(as_pandas(whitening.apply(df).orderBy("vec_id")).whitened)
    np.testing.assert_allclose(whitened.ravel(), np.array([0, 0, -1, 1]) * 1.5**0.5)


def test_deviation_is_null_on_long_overflow(spark):
    df = make_embeddings_df(spark, [[1e15], [0.0], [-1e15]])
    assert [
        row.deviation for row in fit_whitening(df).apply(df).orderBy("vec_id").collect()
    ] == [None, 0, None]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 1.0]] * 2])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    whitening = fit_whitening(df)
    expected = [([], 0) for vector in vectors if vector is not None]
    assert whitening.apply(df).select("whitened", "deviation").collect() == expected
    assert whitening.identity_error() == 0
