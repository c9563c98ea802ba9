"""PCA whitening: project centred embeddings onto their top components and scale to unit variance.

The count, sums and scatter matrix are computed in one pass and merged by tree aggregation. Only these
statistics, whose size depends on the dimension alone, are collected to the driver. The top eigenpairs
are computed by :mod:`curarium.llm.spectrum`, and applying the projection requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, size
from pyspark.sql.types import IntegralType

from curarium.functions.sql import quote
from curarium.llm.batches import Batches
from curarium.llm.spectrum import Eigenpair, Spectrum
from curarium.llm.vectors import as_matrix, as_vectors, is_finite_vector
from curarium.runtime.session import get_shuffle_partitions


class Moments(NamedTuple):
    """The count, sums (exact for integer input) and scatter matrix of a set of vectors."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of the rows, centring first so that a large common offset loses no precision."""
        sums = matrix.sum(axis=0)
        centred = matrix - sums / max(len(matrix), 1)
        return cls(len(matrix), sums, centred.T @ centred)

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / max(self.count, 1)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = self.mean - other.mean
        between_scatter = np.outer(delta, delta) * (
            self.count * other.count / max(count, 1)
        )
        return Moments(
            count,
            self.sums + other.sums,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model. Component ``k`` is ``components[k - 1]``."""

    moments: Moments
    components: list[Eigenpair]

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.moments.sums)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [
            pair.value / float(self.moments.covariance.trace())
            for pair in self.components
        ]


def _filter_valid_vectors(df: DataFrame, vector_col: str, dimension: int) -> DataFrame:
    return df.filter(
        (size(quote(vector_col)) == dimension)
        & is_finite_vector(col(quote(vector_col)))
    )


def _infer_dimension(df: DataFrame, vector_col: str) -> int:
    lengths = df.filter(is_finite_vector(col(quote(vector_col)))).select(
        size(quote(vector_col)).alias("length")
    )
    counts = lengths.filter("length > 0").groupBy("length").count()
    most_common = counts.orderBy(desc("count"), desc("length")).first()
    return most_common.length if most_common else 0


def _compute_moments(df: DataFrame, vector_col: str, dimension: int) -> Moments:
    """Compute the moments of a vector column. All vectors must be valid."""
    vectors = df.select(col(quote(vector_col)).alias("vector"))
    is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    element_type, dtype = (
        ("bigint", np.int64) if is_integral else ("double", np.float64)
    )

    def merge_all(partials: Iterable[Moments]) -> Moments:
        return reduce(
            Moments.merge, partials, Moments.of(np.zeros((0, dimension), dtype))
        )

    def serialize(moments: Moments) -> Batches:
        if moments.count:
            columns = [
                [moments.count],
                [moments.sums.tobytes()],
                [moments.scatter.tobytes()],
            ]
            yield pa.record_batch(columns, Moments._fields)

    def deserialize(rows: Iterable[Iterable]) -> Iterator[Moments]:
        for count, sums, scatter in rows:
            yield Moments(
                count,
                np.frombuffer(sums, dtype),
                np.frombuffer(scatter).reshape(dimension, dimension),
            )

    def aggregate_partition(batches: Batches) -> Batches:
        return serialize(
            merge_all(
                Moments.of(as_matrix(batch["vector"], dimension)) for batch in batches
            )
        )

    def merge_partials(batches: Batches) -> Batches:
        return serialize(
            merge_all(
                deserialize(
                    row.values() for batch in batches for row in batch.to_pylist()
                )
            )
        )

    schema = "count bigint, sums binary, scatter binary"
    partials_df = vectors.select(
        col("vector").cast(f"array<{element_type}>")
    ).mapInArrow(aggregate_partition, schema)
    merged = partials_df.repartition(
        isqrt(get_shuffle_partitions(df.sparkSession))
    ).mapInArrow(merge_partials, schema)
    return merge_all(deserialize(merged.toLocalIterator(prefetchPartitions=True)))


def fit_whitening(
    embeddings: DataFrame,
    num_components: int,
    vector_col: str = "embedding",
    dimension: int | None = None,
) -> WhiteningModel:
    """Fit the mean and the top ``num_components`` principal components on all valid vectors.

    A vector is invalid if it is null, has a null or non-finite element, or has a length other than
    ``dimension``. Rows are not deduplicated. Zero-variance directions cannot be scaled, so rank-deficient
    input may yield fewer components, and an empty table yields none. Components with equal eigenvalues
    form an arbitrary orthogonal basis of their eigenspace. Each task holds a few ``dimension`` by
    ``dimension`` matrices of doubles in memory.

    Args:
        dimension: Defaults to the most common vector length, which takes an extra pass to infer.
    """
    dimension = dimension or _infer_dimension(embeddings, vector_col)
    moments = _compute_moments(
        _filter_valid_vectors(embeddings, vector_col, dimension), vector_col, dimension
    )
    return WhiteningModel(moments, Spectrum(moments.covariance).leading(num_components))


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add an array column of whitened coordinates, dropping rows with invalid vectors.

    Other columns pass through, and an existing ``output_col`` is replaced.
    """
    mean = model.moments.mean
    dimension = model.dimension
    axes = [pair.vector / np.sqrt(pair.value) for pair in model.components]
    projection = np.reshape(axes, (len(axes), dimension)).T

    def project(vectors: pa.Array) -> pa.Array:
        return as_vectors((as_matrix(vectors, dimension) - mean) @ projection)

    whitened = arrow_udf(project, "array<double>")(col(quote(vector_col)))
    return _filter_valid_vectors(embeddings, vector_col, dimension).withColumn(
        output_col, whitened
    )


def identity_error(
    whitened: DataFrame, model: WhiteningModel, whitened_col: str = "whitened"
) -> float:
    """Return the maximum deviation of the whitened covariance from the identity. On new data, this measures drift."""
    num_components = len(model.components)
    return float(
        np.abs(
            _compute_moments(whitened, whitened_col, num_components).covariance
            - np.eye(num_components)
        ).max(initial=0)
    )
