"""Sufficient statistics for least squares: count, means and centred cross-products."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from epipanel.functions.columns import column, quoted
from epipanel.models.algebra import retains_precision, factorize_scatter


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of rows with no missing values.

    ``root`` is a small square-root factor of the scatter matrix. It has the same cross-products as
    the centred data, so regressing on it gives the same coefficients and residual sum of squares.
    """

    columns: tuple[str, ...]
    count: int
    weight: float
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        size = len(columns)
        return cls(tuple(columns), 0, 0.0, np.zeros(size), np.zeros((size, size)))

    @classmethod
    def from_products(
        cls, columns: Sequence[str], products: Sequence[float]
    ) -> "Moments":
        """Build centred moments from a ``product_sums`` result."""
        weight, mean, scatter, norms = _centre_product_sums(products)
        return cls(
            tuple(columns),
            round(weight),
            weight,
            mean,
            factorize_scatter(scatter, norms),
        )

    @classmethod
    def from_summary(cls, columns: Sequence[str], summary: Row | Mapping) -> "Moments":
        """Build moments from a ``moment_summary`` result, keeping constant columns exact."""
        if not summary["n"]:
            return cls.empty(columns)
        moments = cls.from_products(columns, summary["products"])
        has_variance = np.less(summary["low"], summary["high"])
        mean = np.where(has_variance, moments.mean, summary["low"])
        return replace(
            moments, count=summary["n"], mean=mean, root=moments.root * has_variance
        )

    @property
    def scatter(self) -> np.ndarray:
        return self.root.T @ self.root

    @property
    def std(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.linalg.norm(self.root, axis=0) / np.sqrt(self.weight)

    @property
    def uncentred_root(self) -> np.ndarray:
        """The equivalent of ``root`` for the uncentred data."""
        return np.vstack([self.root, np.sqrt(self.weight) * self.mean])

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(name) for name in columns]
        return replace(
            self,
            columns=tuple(columns),
            mean=self.mean[indices],
            root=self.root[:, indices],
        )

    def standardize(self, columns: Sequence[str], by: "Moments") -> "Moments":
        """Z-score ``columns`` using the mean and std of ``by``; those constant in ``by`` become 0."""
        is_selected = np.isin(self.columns, columns)
        scale = np.where(is_selected, 1 / np.where(by.std > 0, by.std, np.inf), 1)
        return replace(
            self,
            mean=(self.mean - by.mean * is_selected) * scale,
            root=self.root * scale,
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        if not self.count or not other.count:
            return self if self.count else other
        weight = self.weight + other.weight
        mean_diff = other.mean - self.mean
        between_root = mean_diff * np.sqrt(self.weight * other.weight / weight)
        root = np.linalg.qr(np.vstack([self.root, other.root, between_root]), mode="r")
        mean = self.mean + mean_diff * other.weight / weight
        return Moments(self.columns, self.count + other.count, weight, mean, root)

    def __sub__(self, subset: "Moments") -> "Moments":
        """Return the moments after removing ``subset``, which must be a subset of these rows."""
        if subset.count == self.count:
            return Moments.empty(self.columns)
        weight = self.weight - subset.weight
        mean_diff = subset.mean - self.mean
        between_scatter = (
            np.outer(mean_diff, mean_diff) * self.weight * subset.weight / weight
        )
        norms = np.linalg.norm(self.uncentred_root, axis=0)
        root = factorize_scatter(self.scatter - subset.scatter - between_scatter, norms)
        mean = self.mean - mean_diff * subset.weight / weight
        return Moments(self.columns, self.count - subset.count, weight, mean, root)


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> Moments:
    """Compute optionally weighted moments of ``columns``, which must have no missing values.

    This takes one pass unless the columns are nearly collinear or nearly constant. In that case,
    a second pass centres them and projects them onto their principal axes to recover the precision
    lost by squaring (CholeskyQR2; Fukaya et al., 2014).
    """
    summary = _collect_moment_summary(
        df, [column(name).cast("double") for name in columns], weight
    )
    first_pass = Moments.from_summary(columns, summary)
    varying_indices = [
        i for i, (low, high) in enumerate(zip(summary.low, summary.high)) if low != high
    ]
    if not varying_indices:
        return first_pass
    _, _, scatter, norms = _centre_product_sums(summary.products)
    block, norms = np.ix_(varying_indices, varying_indices), norms[varying_indices]
    if retains_precision(scatter[block], norms):
        return first_pass

    _, axes = np.linalg.eigh(scatter[block] / np.outer(norms, norms))
    names = [columns[i] for i in varying_indices]
    projections = [
        linear_combination(names, first_pass.mean[varying_indices], axis / norms)
        for axis in axes.T
    ]
    second_pass = Moments.from_summary(
        names, _collect_moment_summary(df, projections, weight)
    )
    mean = first_pass.mean.copy()
    root = np.zeros_like(first_pass.root)
    mean[varying_indices] += second_pass.mean @ axes.T * norms
    root[block] = second_pass.root @ axes.T * norms
    return replace(first_pass, mean=mean, root=root)


def is_well_conditioned(products: Sequence[float]) -> bool:
    """Check whether a ``product_sums`` result alone gives the moments to nearly full precision."""
    if not (np.diag(to_symmetric_matrix(products)) > 0).all():
        return False
    _, _, scatter, norms = _centre_product_sums(products)
    return retains_precision(scatter, norms)


def moment_summary(columns: Sequence[str], weight: str | None = None) -> Column:
    """Build the ``Moments`` aggregate expression for double ``columns`` with no missing values."""
    return struct(
        F.count("*").alias("n"),
        array(*map(F.min, columns)).alias("low"),
        array(*map(F.max, columns)).alias("high"),
        product_sums(columns, weight, with_ones=True).alias("products"),
    )


def product_sums(
    columns: Sequence[str], weight: str | None = None, with_ones: bool = False
) -> Column:
    """Aggregate the upper triangle of X'WX into an array that ``to_symmetric_matrix`` can unpack.

    X consists of ``columns``, preceded by a column of ones if ``with_ones`` is set.
    """
    terms = ["1D"] * with_ones + [quoted(name) for name in columns]
    weight_prefix = f"{quoted(weight)} * " if weight else ""
    sum_exprs = [
        f"sum({weight_prefix}{a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    ]
    return F.expr(f"array({', '.join(sum_exprs)})")


def to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def linear_combination(
    columns: Sequence[str], centre: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the weighted sum of ``columns`` after subtracting each column's ``centre``."""
    terms = zip(map(quoted, columns), centre.tolist(), weights.tolist())
    return F.expr(
        " + ".join(f"({x} - {offset}D) * {weight}D" for x, offset, weight in terms)
    )


def _collect_moment_summary(
    df: DataFrame, exprs: Sequence[Column], weight: Column | None
) -> Row:
    named_exprs = {f"_{i}": expr for i, expr in enumerate(exprs)}
    if weight is None:
        return (
            df.withColumns(named_exprs)
            .agg(moment_summary(list(named_exprs)))
            .first()[0]
        )
    weighted_df = df.withColumns(named_exprs | {"_weight": weight})
    return weighted_df.agg(moment_summary(list(named_exprs), "_weight")).first()[0]


def _centre_product_sums(
    products: Sequence[float],
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the total weight, means, centred cross-products and uncentred column norms."""
    matrix = to_symmetric_matrix(products)
    weight = float(matrix[0, 0])
    mean = matrix[0, 1:] / matrix[0, 0]
    gram = matrix[1:, 1:]
    return weight, mean, gram - weight * np.outer(mean, mean), np.sqrt(np.diag(gram))
