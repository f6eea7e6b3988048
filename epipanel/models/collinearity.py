"""Variance inflation factors (VIF): how well the other features explain each feature.

Moments are computed once and reused for every auxiliary regression and elimination round.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from epipanel.models.algebra import solve_least_squares, residual_sum_of_squares
from epipanel.models.moments import Moments, compute_moments
from epipanel.operators.selection import drop_incomplete
from epipanel.sources.tables import create_small_dataframe

# VIFs that match to this many significant digits are tied. Ties are broken by feature name.
_RANKING_DIGITS = 6
# Digits beyond this precision depend on summation order.
_REPORTED_DIGITS = 13


def compute_vif(
    moments: Moments, centred: bool = False, flat: float | None = math.inf
) -> dict[str, float | None]:
    """Compute each column's VIF as TSS / RSS from its regression on the other columns.

    Unless ``centred`` is set, squares are taken about zero and the regression has no intercept.
    An exactly collinear column gets infinity, and one with a zero sum of squares gets ``flat``.
    All VIFs are ``None`` for empty input.
    """
    if not moments.count:
        return dict.fromkeys(moments.columns)
    root = moments.root if centred else moments.uncentred_root

    def compute_column_vif(index: int) -> float | None:
        target = root[:, index]
        design = np.delete(root, index, axis=1)
        if not design.size:
            return 1.0
        if not target.any():
            return flat
        rss = residual_sum_of_squares(
            design, target, solve_least_squares(design, target)[0]
        )
        return (
            _round_significant(max(target @ target / rss, 1), _REPORTED_DIGITS)
            if rss
            else math.inf
        )

    return {
        name: compute_column_vif(index) for index, name in enumerate(moments.columns)
    }


def rank_by_vif(df: DataFrame, feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rank the features in each set by uncentred VIF, using the rows complete for that set."""
    rows = []
    for set_name, features in feature_sets.items():
        moments = compute_moments(drop_incomplete(df, features), features)
        vifs = compute_vif(moments)
        ranked = enumerate(_sort_by_vif_desc(vifs), start=1)
        rows += [
            (set_name, name, moments.count, vifs[name], rank) for rank, name in ranked
        ]
    schema = "feature_set string, feature string, n_rows long, vif double, vif_rank int"
    return create_small_dataframe(df.sparkSession, rows, schema)


def compare_vif(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's uncentred and centred VIF, or null where its sum of squares is zero."""
    moments = compute_moments(drop_incomplete(df, features), features)
    uncentred = compute_vif(moments, flat=None)
    centred = compute_vif(moments, centred=True, flat=None)
    rows = [(name, moments.count, uncentred[name], centred[name]) for name in features]
    schema = "feature string, n_rows long, vif_uncentred double, vif_centred double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def eliminate_collinear(
    df: DataFrame, candidates: Sequence[str], max_vif: float = 10
) -> DataFrame:
    """Repeatedly drop the candidate with the highest uncentred VIF until none exceeds ``max_vif``.

    Every round uses the rows that are complete for all candidates. Retained features have a null
    ``dropped_round`` and report their VIF within the final set.
    """
    moments = compute_moments(drop_incomplete(df, candidates), candidates)
    vifs, dropped = compute_vif(moments), []
    while moments.count and max(vifs.values()) > max_vif:
        most_collinear, *remaining = _sort_by_vif_desc(vifs)
        dropped.append((most_collinear, len(dropped) + 1, vifs[most_collinear]))
        vifs = compute_vif(moments.select(remaining))
    retained = [(name, None, vif) for name, vif in vifs.items()]
    schema = "feature string, dropped_round int, vif double"
    return create_small_dataframe(df.sparkSession, dropped + retained, schema)


def _sort_by_vif_desc(vifs: Mapping[str, float | None]) -> list[str]:
    rounded = {
        name: _round_significant(vif or 0, _RANKING_DIGITS)
        for name, vif in vifs.items()
    }
    return sorted(rounded, key=lambda name: (-rounded[name], name))


def _round_significant(value: float, digits: int) -> float:
    return float(f"{value:.{digits}g}")
