"""Detect distribution drift between a model's training data and new data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from epipanel.functions.numeric import count_true
from epipanel.operators.profile import unpivot_columns
from epipanel.operators.quantiles import exact_quantiles, discrete_quantile_position
from epipanel.operators.selection import cast_to_double
from epipanel.sources.tables import create_small_dataframe

_SCHEMA = "bin int, upper_edge double, n_train long, n_new long, psi double"


def compute_psi(
    train_df: DataFrame, new_df: DataFrame, column: str, n_bins: int = 10
) -> DataFrame:
    """Compute each bin's term of the population stability index, ``(q - p) * ln(q / p)``.

    Bin edges are exact quantiles of the training values, and upper edges are inclusive. The term
    is null if either dataset has no values in the bin. By a common rule of thumb, a sum above
    0.25 calls for retraining.
    """
    positions = {
        f"edge_{k}": discrete_quantile_position(k, n_bins) for k in range(1, n_bins)
    }
    edges_df = exact_quantiles(
        unpivot_columns(train_df, [column]), ["column_name"], "value", positions
    )
    edges = list(edges_df.select(*positions).first())

    def tag_values(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            cast_to_double(df, column).alias("value"), lit(is_new).alias("is_new")
        )

    bin_index = count_true(col("value") > edge for edge in edges if edge is not None)
    binned_df = (
        tag_values(train_df, False)
        .union(tag_values(new_df, True))
        .dropna()
        .withColumn("place", bin_index)
    )
    counts = {False: [0] * n_bins, True: [0] * n_bins}
    for is_new, index, n_values in (
        binned_df.groupBy("is_new", "place").count().collect()
    ):
        counts[is_new][index] = n_values

    def compute_term(n_train: int, n_new: int) -> float | None:
        if not n_train or not n_new:
            return None
        p = n_train / sum(counts[False])
        q = n_new / sum(counts[True])
        return (q - p) * math.log(q / p)

    bins = zip(range(1, n_bins + 1), [*edges, None], counts[False], counts[True])
    rows = [
        (i, edge, n_train, n_new, compute_term(n_train, n_new))
        for i, edge, n_train, n_new in bins
    ]
    return create_small_dataframe(train_df.sparkSession, rows, _SCHEMA)
