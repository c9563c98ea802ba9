import numpy as np
import pytest

from curarium.llm.queries import whitened_embeddings
from curarium.llm.spectrum import Spectrum
from curarium.llm.whitening import fit_whitening, identity_error, whiten
from tests.support import to_multiset, get_physical_plan, read_rows, rows, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "steep": 10.0 ** np.arange(3, -7, -1),
    "tied": [9, 9, 9, 4, 4, 1, 1, 1, 1, 0.5],
    "nearly tied": 1
    + np.array([0, 1e-15, 1e-14, 1e-13, 1e-12, 1e-10, 1e-8, 1e-6, 1e-4]),
    "all equal": np.ones(12),
    "singular": [5, 2, 1, 0, 0, 0],
    "tiny": 1e-200 * np.arange(1, 10),
    "single": [3],
}


def make_matrix_with_eigenvalues(eigenvalues, seed):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )[0]
    matrix = (
        basis * eigenvalues @ basis.T if seed else np.diag(eigenvalues).astype(float)
    )
    return (matrix + matrix.T) / 2


def test_inertia_counts_eigenvalues_above_shift():
    eigenvalues = np.arange(-10.0, 20)
    for seed in range(3):
        spectrum = Spectrum(make_matrix_with_eigenvalues(eigenvalues, seed))
        assert [spectrum.count_above(shift) for shift in eigenvalues - 1e-9] == list(
            range(30, 0, -1)
        )
    assert Spectrum(np.array([[1.0, 1], [1, 1]])).count_above(1) == 1


@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA)
def test_leading_eigenpairs_are_accurate_orthonormal_and_within_rank_bounds(values):
    expected = sorted((value for value in values if value > 0), reverse=True)[:8]
    for seed in range(25):
        matrix = make_matrix_with_eigenvalues(values, seed)
        pairs = Spectrum(matrix).leading(8)
        vectors = np.array([pair.vector for pair in pairs])
        assert [pair.value for pair in pairs] == pytest.approx(
            expected, rel=0, abs=1e-13 * expected[0]
        )
        assert np.abs(vectors @ vectors.T - np.eye(len(pairs))).max() < 1e-13
        assert (
            np.abs(matrix @ vectors.T - vectors.T * expected).max()
            < 1e-13 * expected[0]
        )
        assert all(
            pair.greater < rank <= pair.at_least for rank, pair in enumerate(pairs, 1)
        )


def test_eigensolver_converges_cubically():
    for pair in Spectrum(make_matrix_with_eigenvalues(np.arange(1.0, 65), 1)).leading(
        8
    ):
        # Adjacent eigenvalues are 1 apart, so each iteration roughly cubes a small residual.
        steps = zip(pair.residuals, pair.residuals[1:], strict=False)
        converging_steps = [
            (before, after) for before, after in steps if 1e-10 < before < 0.2
        ]
        assert converging_steps[-1][1] < max(3 * converging_steps[-1][0] ** 3, 1e-12)
        assert len(pair.residuals) < 12


def test_numerically_stable_with_large_offset_and_skewed_partitions(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 12)) @ rng.standard_normal((12, 12)) + 1e8
    vectors[:1000] = vectors[0]
    embeddings_df = table(
        spark, EMBEDDING_SCHEMA, *enumerate(vectors.tolist())
    ).repartitionByRange(9, "vec_id")
    model = fit_whitening(embeddings_df, 5)
    assert model.moments.covariance == pytest.approx(
        np.cov(vectors.T, bias=True), abs=1e-4
    )
    whitened_df = whiten(embeddings_df, model)
    coordinates = np.array([row.whitened for row in whitened_df.collect()])
    assert np.cov(coordinates.T, bias=True) == pytest.approx(np.eye(5), abs=1e-5)
    assert identity_error(whitened_df, model) < 1e-5
    assert identity_error(whitened_df.filter("vec_id >= 1000"), model) > 0.1


def test_handles_invalid_vectors_duplicates_column_collisions_and_low_rank_input(spark):
    valid_rows = [
        (None, [0.0, 0, 7]),
        (1, [4.0, 0, 7]),
        (1, [4.0, 0, 7]),
        (2, [0.0, 0, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1],
        [float("nan"), 1, 1],
        [1, float("-inf"), 1],
        [1.0] * 50_000,
    ]
    records = [
        (*row, "x", "y") for row in [*valid_rows, *enumerate(invalid_vectors, 10)]
    ]
    embeddings_df = table(spark, f"{EMBEDDING_SCHEMA}, vector, whitened", *records)
    model = fit_whitening(embeddings_df, 8)
    assert (model.moments.count, model.explained) == (4, [pytest.approx(1)])
    whitened_df = whiten(embeddings_df, model)
    assert rows(
        whitened_df.selectExpr(
            "vec_id", "vector", "size(whitened)", "round(whitened[0], 9)"
        )
    ) == to_multiset(
        (None, "x", 1, -1), (1, "x", 1, 1), (1, "x", 1, 1), (2, "x", 1, -1)
    )
    assert "Exchange" not in get_physical_plan(whitened_df)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    table(spark, EMBEDDING_SCHEMA, *enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, tmp_path).isEmpty()


def test_whitened_embeddings_match_dense_eigensolver_on_sample_data(spark, sample_dir):
    records = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    quantized = (
        np.floor(1024 * np.array([row["embedding"] for row in records])).astype(
            np.int64
        )
        + 100_000
    )
    n = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])

    report_df = whitened_embeddings(spark, sample_dir)
    assert get_physical_plan(report_df).count("EvalPython") == 1
    sorted_table = report_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: sorted_table[name].to_numpy().reshape(n, 8) for name in report_df.columns
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in records]
    assert (actual["component"] == np.arange(1, 9)).all()
    assert (actual["n"] == n).all()
    assert (
        actual["deviation"].T
        == ((n * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
