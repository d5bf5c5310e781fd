"""Well-conditioned bases that make optimization invariant to feature scale."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Relative tolerances for treating a feature as constant and a combination of features as collinear.
_CONSTANT_TOLERANCE = 1e-11
_COLLINEARITY_TOLERANCE = 1e-9
_CURVATURE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Basis:
    """A linear map from (1, features) to model terms. With an intercept, the first term is the constant 1."""

    matrix: np.ndarray

    @property
    def terms(self) -> int:
        return self.matrix.shape[1]

    def to_terms(self, features: np.ndarray) -> np.ndarray:
        """Transform feature rows into this basis, returning one array per term."""
        return self.matrix[1:].T @ features.T + self.matrix[0][:, None]

    def to_features(self, parameters: np.ndarray) -> np.ndarray:
        """Convert ``parameters`` in this basis to the equivalent intercept and raw feature coefficients."""
        return parameters @ self.matrix.T

    def to_term_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert weighted sums of (1, features) over rows to the corresponding weighted sums of the terms."""
        return sums @ self.matrix

    def damping(self, strength: float) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies gradients by the inverse of ``I + strength * H``.

        ``H`` is the Hessian, in this basis, of half the squared L2 norm of the raw parameters.
        """
        inverse = np.linalg.inv(
            np.eye(self.terms) + strength * self.matrix.T @ self.matrix
        )
        return lambda gradients: gradients @ inverse

    def restate(self, factor: np.ndarray) -> np.ndarray:
        """Convert a matrix factor of (1, features, label), optionally flattened, to a factor of (terms, label)."""
        rows = factor.reshape(-1, len(self.matrix) + 1)
        return np.hstack([rows[:, :-1] @ self.matrix, rows[:, -1:]])

    @classmethod
    def identity(cls, num_features: int) -> Basis:
        """Return the basis whose terms are the constant 1 and the untransformed features."""
        return cls(np.eye(num_features + 1))

    @classmethod
    def from_factor(
        cls, factor: np.ndarray, intercept: bool, decorrelate: bool
    ) -> Basis:
        """Build a basis of centred, unit-variance terms from a factor of the data matrix.

        Constant features are dropped. With ``decorrelate`` the terms are also whitened, so collinear
        features share a term. Otherwise each term maps to a single feature, as regularization requires.
        """
        r_factor = np.linalg.qr(factor[:, :-1], "r")
        r_factor /= r_factor[0, 0]
        r_features = r_factor[:, 1:]
        means, deviations = (
            (r_features[0], r_features[1:])
            if intercept
            else (np.zeros_like(r_features[0]), r_features)
        )
        stds = np.linalg.norm(deviations, axis=0)
        is_nonconstant = stds > _CONSTANT_TOLERANCE * np.linalg.norm(r_features, axis=0)
        projection = np.eye(len(stds))[:, is_nonconstant] / stds[is_nonconstant]
        if decorrelate and is_nonconstant.any():
            _, singular_values, components = np.linalg.svd(
                deviations @ projection, full_matrices=False
            )
            rank_mask = singular_values > _COLLINEARITY_TOLERANCE * singular_values[0]
            projection = (
                projection @ components[rank_mask].T / singular_values[rank_mask]
            )
        matrix = np.vstack([-means @ projection, projection])
        return cls(np.hstack([np.eye(len(matrix), 1), matrix]) if intercept else matrix)


@dataclass(frozen=True)
class CodedBasis(Basis):
    """A basis applied to sums instead of rows, so categorical features can stay index-encoded.

    The sums are over (1, features) minus ``origin``, which centres numeric features to preserve precision.
    ``origin`` is 0 for the constant term and for all category levels.
    """

    origin: np.ndarray

    @classmethod
    def from_spreads(
        cls, stats: np.ndarray, spans: Sequence[int], intercept: bool
    ) -> CodedBasis:
        """Build a basis with one term per feature from a two-row factor of means and standard deviations."""
        factor = np.pad(stats.reshape(2, -1), [(0, 0), (0, 1)])
        is_centred = np.append(False, np.repeat(np.equal(spans, 1), spans)) & intercept
        basis = Basis.from_factor(factor, intercept, decorrelate=False)
        return cls(basis.matrix, is_centred * factor[0, :-1] / factor[0, 0])

    @property
    def from_origin(self) -> np.ndarray:
        """The matrix that maps (1, features) minus ``origin`` to the same terms."""
        return np.vstack([self.matrix[0] + self.origin @ self.matrix, self.matrix[1:]])


@dataclass(frozen=True)
class ScaledBasis:
    """A standardizing basis for sparse rows, with terms 1 and (feature - ``means``) * ``scales``.

    Transforms parameters and sums like :class:`Basis`, without building a square matrix or densifying any row.
    """

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def from_moments(cls, sums: np.ndarray, sums_of_squares: np.ndarray) -> ScaledBasis:
        """Build a unit-variance basis from sums and sums of squares of (1, features). Constant features scale to 0."""
        means = sums[1:] / sums[0]
        mean_squares = sums_of_squares[1:] / sums[0]
        variances = mean_squares - means**2
        return cls(
            means,
            np.where(variances > _CURVATURE_TOLERANCE * mean_squares, variances, np.inf)
            ** -0.5,
        )

    @property
    def terms(self) -> int:
        return len(self.means) + 1

    def to_features(self, parameters: np.ndarray) -> np.ndarray:
        coefficients = parameters[..., 1:] * self.scales
        return np.concatenate(
            [
                parameters[..., :1] - (coefficients @ self.means)[..., None],
                coefficients,
            ],
            axis=-1,
        )

    def from_features(self, raw_params: np.ndarray) -> np.ndarray:
        """Convert an intercept and raw feature coefficients to the equivalent parameters in this basis."""
        term_params = np.divide(
            raw_params[1:],
            self.scales,
            out=np.zeros_like(self.scales),
            where=self.scales > 0,
        )
        return np.append(raw_params[0] + raw_params[1:] @ self.means, term_params)

    def to_term_sums(self, sums: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [sums[..., :1], (sums[..., 1:] - sums[..., :1] * self.means) * self.scales],
            axis=-1,
        )

    def damping(self, strength: float) -> Callable[[np.ndarray], np.ndarray]:
        """Return the gradient damping function, using the Sherman-Morrison formula.

        The Hessian is diagonal plus a rank-one term from the intercept, so the inverse has a closed form.
        """
        diagonal = 1 + strength * np.append(0, self.scales**2)
        intercept = np.append(1, -self.means * self.scales)
        correction = intercept / diagonal
        scale = strength / (1 + strength * intercept @ correction)
        return lambda gradients: gradients / diagonal - scale * np.outer(
            gradients @ correction, correction
        )


def solve_symmetric(curvature: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a positive semi-definite system, which zero weights can make singular."""
    eigenvalues, eigenvectors = np.linalg.eigh(curvature)
    eigenvalues[eigenvalues <= _CURVATURE_TOLERANCE * eigenvalues[-1:]] = np.inf
    return eigenvectors @ (slope @ eigenvectors / eigenvalues)
