"""Non-linear challenger model: a random forest trained on the baseline's residuals.

Trees cannot extrapolate beyond their training range, and later periods fall outside it. The
linear baseline therefore models the trend, while the forest learns only the remaining non-linear
structure.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epipanel.models.linear import LinearModel
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# Bins for splitting continuous features. maxBins is raised if there are more region categories.
_BINS = 64


def fit_challenger(
    train_df: DataFrame,
    baseline: LinearModel,
    spec: PanelSpec = DIABETES_OBESITY,
    seed: int = 0,
) -> PipelineModel:
    """Fit a pipeline that adds ``baseline_prediction`` and ``prediction`` columns.

    Its features are the predictors, the period and the region. The baseline is embedded as a
    stage, so a saved pipeline is self-contained and needs only Spark to load.
    """
    # Null regions and regions unseen during training share one extra index.
    indexer = StringIndexer(
        inputCol=spec.region, outputCol="_region", handleInvalid="keep"
    )
    indexer_model = indexer.fit(train_df)
    feature_stages = [
        _build_select_transformer(f"*, {baseline.to_sql()} AS baseline_prediction"),
        indexer_model,
        VectorAssembler(
            inputCols=[*spec.predictors, spec.period, "_region"], outputCol="_inputs"
        ),
    ]
    features_df = PipelineModel(feature_stages).transform(train_df)

    # A large minimum leaf size prevents overfitting to outliers and individual entities.
    forest = RandomForestRegressor(
        featuresCol="_inputs",
        labelCol="_residual",
        predictionCol="_correction",
        numTrees=12,
        maxDepth=5,
        maxBins=max(_BINS, len(indexer_model.labelsArray[0]) + 1),
        minInstancesPerNode=100,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(
        features_df.withColumn(
            "_residual", col(spec.target) - col("baseline_prediction")
        )
    )

    low, high = spec.percent_range
    prediction_sql = (
        f"least(greatest(baseline_prediction + _correction, {low}D), {high}D)"
    )
    output_stage = _build_select_transformer(
        f"* EXCEPT (_region, _inputs, _correction), {prediction_sql} AS prediction"
    )
    return PipelineModel([*feature_stages, forest, output_stage])


def _build_select_transformer(select_list: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")
