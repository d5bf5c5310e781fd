"""PCA whitening: transforms embeddings into uncorrelated components with unit variance.

Entries are quantized to integers so that the covariance can be computed exactly from bit planes. Only the
eigendecomposition uses floating point. Vectors are deduplicated first, so duplicates don't bias the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.columns import column, is_finite
from evenhand.llm import arrays
from evenhand.llm.bit_sliced import compute_exact_scatter
from evenhand.llm.frames import limit_arrow_batch_bytes, with_struct_fields
from evenhand.llm.scratch import store

# Caps the dimension of the covariance matrix, which is decomposed on the driver.
MAX_DIMENSIONS = 4096
# Eigenvalues below this fraction of the largest are numerically indistinguishable from 0.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    Attributes:
        vector: The name of the embedding column.
        scale: The quantization scale. An entry c is quantized to floor(scale * c).
        fit_list: The distinct quantized training vectors, in column ``x``.
        count: The number of training vectors.
        sums: Per-dimension sums of the training vectors, as Python integers.
        axes: Unit eigenvectors of the covariance matrix as columns, by descending variance. The largest-magnitude
            entry of each is positive.
        variances: The eigenvalue of each axis.
        explained: The explained variance ratio of each axis.
    """

    vector: str
    scale: int
    fit_list: DataFrame
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep the rows with a valid vector and add its ``whitened`` components and ``deviation``.

        The deviation is the exact sum of (count * x - sums)², or null if that overflows a long. Entries beyond
        the fitted dimensions are ignored. Existing columns with these two names are replaced; the rest are preserved.
        """
        vector = column(self.vector)
        quantized = _quantize(vector, self.scale, len(self.sums))
        return with_struct_fields(
            df.filter(_is_valid_vector(vector)), self._measure(quantized)
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened training covariance and the identity matrix."""
        (error,) = (
            self.fit_list.select(
                self._measure(F.col("x"))["whitened"].alias("whitened")
            )
            .select("whitened", F.posexplode("whitened").alias("row", "left"))
            .select("row", "left", F.posexplode("whitened").alias("column", "right"))
            .filter("row <= column")
            .groupBy("row", "column")
            .agg(F.covar_pop("left", "right").alias("covariance"))
            .agg(F.max(F.abs(F.expr("covariance - double(row = column)"))))
            .first()
        )
        return error or 0.0

    def _measure(self, quantized: Column) -> Column:
        count = max(self.count, 1)
        sums = self.sums
        projection = self.axes / np.sqrt(self.variances)

        @F.arrow_udf("whitened array<double>, deviation long")
        def whiten_batch(vectors: pa.Array) -> pa.Array:
            centered = _center_vectors(
                arrays.flatten_list_column(vectors).reshape(len(vectors), len(sums)),
                count,
                sums,
            )
            whitened = centered.astype(float) @ projection / count
            deviations = (centered * centered).sum(axis=1)
            overflows = np.asarray(deviations >= 2**63, bool)
            fields = {
                "whitened": arrays.to_list_array(
                    np.arange(len(vectors) + 1) * projection.shape[1], whitened.ravel()
                ),
                "deviation": pa.array(
                    np.where(overflows, 0, deviations).astype(np.int64), mask=overflows
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return whiten_batch(quantized)


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    scale: int = 256,
) -> WhiteningModel:
    """Fit a whitening transform with up to ``components`` components (default: all) on the distinct vectors in ``df``.

    Vectors that are null or contain a null, NaN or infinity are dropped. Shorter vectors are zero-padded to the
    longest, entries are clamped to the range of a long, and duplicates count once. Zero-variance directions can't be
    whitened and are omitted, so empty input or a single vector yields no components. Components with equal variance
    form an arbitrary but deterministic orthogonal basis of their eigenspace.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    valid_df = df.filter(_is_valid_vector(column(vector_col)))
    dimensions = valid_df.agg(F.max(F.size(column(vector_col)))).first()[0] or 0
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {dimensions} entries are too long to whiten; the limit is {MAX_DIMENSIONS}."
        )
    train_df = store(
        valid_df.select(
            _quantize(column(vector_col), scale, dimensions).alias("x")
        ).distinct(),
        "fit-list",
    )
    scatter = compute_exact_scatter(train_df, dimensions)

    covariance = (scatter.centred / max(scatter.count, 1) ** 2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    )[::-1][:components]
    variances, axes = variances[top_indices], axes[:, top_indices]
    signs = np.array([np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T])
    explained = variances / np.trace(covariance)
    return WhiteningModel(
        vector_col,
        scale,
        train_df,
        scatter.count,
        scatter.sums,
        axes * signs,
        variances,
        explained,
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(
        vector, lambda entry: entry.isNotNull() & is_finite(entry.cast("double"))
    )


def _quantize(vector: Column, scale: int, dimensions: int) -> Column:
    entries = F.transform(
        F.slice(vector, 1, dimensions),
        lambda entry: F.floor(entry.cast("double") * scale),
    )
    return F.concat(
        entries, F.array_repeat(F.lit(0).cast("long"), dimensions - F.size(vector))
    )


def _center_vectors(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Compute ``count * vectors - sums`` exactly, using Python integers if the sum of squares could overflow int64."""
    max_abs = max(
        -int(vectors.min(initial=0)), int(vectors.max(initial=0))
    ) * count + max(map(abs, sums), default=0)
    dtype = np.int64 if max_abs**2 * len(sums) < 2**63 else object
    return count * vectors.astype(dtype) - sums.astype(dtype)
