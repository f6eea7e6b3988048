"""A whitening transform for numerically stable cross-product sums over any subset of rows."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from epipanel.models.algebra import RANK_TOLERANCE
from epipanel.models.moments import Moments, linear_combination


@dataclass(frozen=True)
class Axes:
    """The predictors' principal axes followed by the target, centred and scaled to equal variance.

    Lags of a smooth series differ only in their least significant digits, which squaring loses.
    Whitening puts those differences on the same scale as the other components, so groups of rows
    can be aggregated with plain sums and their moments transformed back to the original columns.
    """

    columns: tuple[str, ...]
    centre: np.ndarray
    to_axes: np.ndarray
    from_axes: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "Axes":
        """Fit the axes from ``moments``, whose last column is the target."""
        norms = np.linalg.norm(moments.root, axis=0)
        normalized_root = moments.root * _safe_reciprocal(norms)
        singular_values = np.ones(len(norms))
        components = np.eye(len(norms))
        _, singular_values[:-1], components[:-1, :-1] = np.linalg.svd(
            normalized_root[:, :-1]
        )
        singular_values[singular_values <= RANK_TOLERANCE] = 0
        scale = np.outer(singular_values, norms) / np.sqrt(moments.weight or 1)
        return cls(
            moments.columns,
            moments.mean,
            components * _safe_reciprocal(scale),
            components * scale,
        )

    @property
    def names(self) -> list[str]:
        return [f"_axis_{i}" for i in range(len(self.columns))]

    def measure(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the axes, adding the coordinate columns listed in ``names``."""
        projections = (
            linear_combination(self.columns, self.centre, axis) for axis in self.to_axes
        )
        return df.withColumns(dict(zip(self.names, projections)))

    def restore(self, moments: Moments) -> Moments:
        """Transform moments of the whitened coordinates back to the original columns."""
        root = moments.root @ self.from_axes
        noise_floor = (
            RANK_TOLERANCE
            * np.sqrt(moments.weight)
            * np.linalg.norm(self.from_axes, axis=0)
        )
        return replace(
            moments,
            columns=self.columns,
            mean=self.centre + moments.mean @ self.from_axes,
            root=root * (np.linalg.norm(root, axis=0) > noise_floor),
        )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return 1 / np.where(values > 0, values, np.inf)
