"""Cluster entities by the mean and trend slope of both measures."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from epipanel.errors import ModelError
from epipanel.functions.aggregates import mean, slope
from epipanel.functions.numeric import round_half_even
from epipanel.operators.scaling import Scaler
from epipanel.operators.selection import series_rows
from epipanel.sources.scratch import materialize
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# Round to this many decimals so that summation error cannot make equal points distinct.
_POINT_DECIMALS = 10
_MAX_ITERATIONS = 300
_MAX_STARTS = 10


def build_trend_profiles(
    panel_df: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Compute each measure's mean and slope for entities with enough observations of both."""
    aggregates = []
    for feed in spec.feeds:
        mean_col = mean(feed.measure)
        slope_col = slope(feed.measure, spec.period, spec.min_trend_points)
        aggregates += [
            mean_col.alias(f"mean{feed.suffix}"),
            slope_col.alias(f"slope{feed.suffix}"),
        ]
    return series_rows(panel_df, spec).groupBy(spec.entity).agg(*aggregates).dropna()


def with_clusters(
    df: DataFrame, columns: Sequence[str], k: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` label from z-scored ``columns``, which must have no missing values.

    Retries with a new seed if a run does not converge or leaves a cluster empty despite having
    enough distinct points. Raises ``ModelError`` if every attempt fails.
    """
    materialized = materialize(df, "profiles")
    if not materialized.n_rows:
        return materialized.frame.withColumn("cluster", lit(0))

    rounded = {name: round_half_even(col(name), _POINT_DECIMALS) for name in columns}
    scales = Scaler.fit(materialized.frame.withColumns(rounded), columns).scales
    z_scores = [
        coalesce(scales[name].apply(value), lit(0.0)) for name, value in rounded.items()
    ]
    features_df = materialized.frame.withColumn(
        "features", array_to_vector(array(*z_scores))
    )

    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt * k,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            continue
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_non_empty == k
            or n_non_empty == features_df.select(*z_scores).distinct().limit(k).count()
        ):
            return model.transform(features_df).drop("features")
    raise ModelError(
        f"k-means did not converge on {k} clusters in {_MAX_STARTS} starts"
    )
