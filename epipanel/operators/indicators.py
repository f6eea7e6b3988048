"""Operators over the record store, which holds the observations of all indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from epipanel.functions.aggregates import mean, population_std, slope
from epipanel.functions.columns import column
from epipanel.functions.numeric import count_true, nan_to_null, outside
from epipanel.functions.text import parse_iso_timestamp
from epipanel.operators.ingest import filter_population
from epipanel.operators.joins import (
    MAX_HOT_KEYS,
    ROWS_PER_TASK,
    LookupTable,
    gather_by,
    in_hot_bucket,
    key_hash,
    split_hot_key_rows,
)
from epipanel.operators.lags import add_row_lags
from epipanel.operators.ordering import (
    distinct_within_keys,
    ranking_sort_keys,
    keep_latest,
    top_k_per_group,
)
from epipanel.operators.quality import count_duplicate_key_rows
from epipanel.operators.quantiles import group_for_sketches
from epipanel.spec import DIABETES_OBESITY, PanelSpec

# The natural key of an observation. Records that share it are revisions of the same observation.
FIGURE_KEYS = ("IndicatorCode", "SpatialDim", "TimeDim", "Dim1", "Dim2", "Dim3")

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_LOG_SIZE = 14


def latest_observations(
    observations: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the latest record and the number of distinct versions for each observation key.

    Records are ordered by release timestamp, then by id. Unparseable dates count as oldest.

    Most keys have one record, so deduplication and picking the latest record share one shuffle.
    Hot keys use a separate aggregation per step, which reduces them before each shuffle.
    """
    records = observations.select(
        *FIGURE_KEYS, "Id", "NumericValue", "Low", "High", "Date"
    )
    recency = struct(parse_iso_timestamp(col("Date")), "Id")

    def select_latest(versions: DataFrame) -> DataFrame:
        return keep_latest(versions, FIGURE_KEYS, recency, count_as="n_versions")

    is_hot = in_hot_bucket(records, FIGURE_KEYS, rows_per_task)
    non_hot_rows = distinct_within_keys(records.filter(~is_hot), FIGURE_KEYS)
    return select_latest(non_hot_rows).union(
        select_latest(records.filter(is_hot).distinct())
    )


def assess_indicator_quality(
    observations: DataFrame, catalog: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Report coverage and rule violations for every indicator in the catalog or the data."""
    value = nan_to_null("NumericValue")
    key_counts = observations.groupBy(*FIGURE_KEYS).agg(
        count("*").alias("rows"),
        count_if(value.isNull()).alias("missing"),
        count_if(outside(value, spec.percent_range)).alias("outside"),
    )
    is_invalid_period = outside(col("TimeDim"), spec.period_range)
    metrics = key_counts.groupBy(col("IndicatorCode").alias("indicator_code")).agg(
        F.sum("rows").alias("n_rows"),
        count_distinct("SpatialDim").alias("n_countries"),
        F.min("TimeDim").alias("first_year"),
        F.max("TimeDim").alias("last_year"),
        F.sum("missing").alias("n_missing"),
        F.sum("outside").alias("n_bad_percent"),
        F.sum(when(is_invalid_period, col("rows"))).alias("n_bad_year"),
        count_duplicate_key_rows("rows").alias("n_duplicate"),
    )
    return (
        metrics.join(catalog, "indicator_code", "full")
        .withColumn(
            "n_bad_percent", when(col("unit") == "percent", col("n_bad_percent"))
        )
        .select("indicator_code", "label", *metrics.columns[1:])
        .fillna(0, [name for name in metrics.columns if name.startswith("n_")])
    )


def find_malformed_entity_codes(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return entity codes that are not trimmed and upper case, with their normalized forms.

    Codes are always compared exactly, so a malformed code splits records off their entity's series.
    """
    code = col("SpatialDim")
    normalized_code = upper(trim(code))
    return (
        observations.filter(code != normalized_code)
        .groupBy(code.alias(spec.entity), normalized_code.alias("proper_code"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("IndicatorCode").alias("n_indicators"),
        )
    )


def summarise_invalid_intervals(observations: DataFrame) -> DataFrame:
    """Count each indicator's intervals that are reversed, zero-width or exclude their estimate."""
    low, high, value = map(nan_to_null, ["Low", "High", "NumericValue"])
    return observations.groupBy(col("IndicatorCode").alias("indicator_code")).agg(
        count(high - low).alias("n_intervals"),
        count_if(low > high).alias("n_reversed"),
        count_if(low == high).alias("n_empty"),
        count_if((low <= high) & ~value.between(low, high)).alias("n_off_estimate"),
    )


def approximate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct entity and entity-period counts, per indicator and overall.

    One pass builds HyperLogLog sketches per indicator, which are merged for the overall counts.
    """
    sketch_cols = {
        "n_countries": ["SpatialDim"],
        "n_country_years": ["SpatialDim", "TimeDim"],
    }
    valid_rows = observations.dropna(subset=["SpatialDim", "TimeDim"])
    sketches = group_for_sketches(
        valid_rows, [col("IndicatorCode").alias("indicator_code")]
    ).agg(
        count("*").alias("n_rows"),
        F.min("TimeDim").alias("first_year"),
        F.max("TimeDim").alias("last_year"),
        *[
            hll_sketch_agg(xxhash64(*fields), _SKETCH_LOG_SIZE).alias(name)
            for name, fields in sketch_cols.items()
        ],
    )
    # A placeholder row ensures the rollup emits a grand total even for empty input.
    placeholder = observations.sparkSession.range(1).select(col("id").alias("n_rows"))
    level = when(grouping("indicator_code") == 1, "all").otherwise("indicator")
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("indicator_code")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            *[
                _estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ],
        )
        .filter((col("level") == "all") | (col("n_rows") > 0))
        .select("level", *sketches.columns)
    )


def filter_valid_observations(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the study population's records that have an indicator, entity, period and value."""
    return (
        filter_population(observations, spec)
        .select(
            col("IndicatorCode").alias("indicator_code"),
            col("SpatialDim").alias(spec.entity),
            col("TimeDim").alias(spec.period),
            col("NumericValue").alias("value"),
        )
        .dropna()
    )


def aggregate_indicator_cells(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY, by: Sequence[str] = ()
) -> DataFrame:
    """Average valid observations into one ``value`` per cell (indicator, entity and period).

    This removes skew for downstream steps: each series has one row per period, however many
    districts and revisions its entity reports.

    If a window ordered by period follows, pass its partition keys as ``by``: the entity, and
    optionally the indicator. An initial scan then counts the records. With fewer than two per
    cell, shuffling them once by those keys is cheaper than shuffling the cells twice. Hot series
    are still pre-aggregated.
    """

    def average_by_cell(rows: DataFrame) -> DataFrame:
        return rows.groupBy("indicator_code", *spec.keys).agg(
            mean("value").alias("value")
        )

    values = filter_valid_observations(observations, spec)
    series_keys = ["indicator_code", spec.entity]
    if not by:
        return average_by_cell(values)
    hot_hashes, n_rows, n_cells = _profile_series_skew(values, series_keys, spec)
    if n_rows >= 2 * n_cells or len(hot_hashes) == MAX_HOT_KEYS:
        return average_by_cell(values)

    non_hot_rows, hot_rows = split_hot_key_rows(values, series_keys, hot_hashes)
    remaining_keys = [key for key in (spec.period, *series_keys) if key not in by]
    window = Window.partitionBy(*by, *remaining_keys).orderBy("value")
    return (
        gather_by(non_hot_rows.unionByName(average_by_cell(hot_rows)), by, n_rows)
        .withColumns(
            {
                "value": mean("value", _unbounded_window(window)),
                "_turn": row_number().over(window),
            }
        )
        .filter(col("_turn") == 1)
        .drop("_turn")
    )


def build_cell_lag_features(
    cells: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Add row lags per series and a z-score per indicator. Reads ``cells`` twice."""
    indicator_stats = cells.groupBy("indicator_code").agg(
        mean("value").alias("mean"), population_std("value").alias("std")
    )
    lags = {f"lag_{lag}": lag for lag in spec.lags}
    lagged = add_row_lags(
        cells, ["indicator_code", spec.entity], spec.period, "value", lags
    )
    return (
        LookupTable(indicator_stats, ["indicator_code"])
        .attach_to(lagged)
        .withColumn("value_scaled", try_divide(col("value") - col("mean"), "std"))
        .drop("mean", "std")
    )


def build_wide_panel(
    observations: DataFrame,
    catalog: DataFrame,
    labels: Sequence[str],
    spec: PanelSpec = DIABETES_OBESITY,
) -> DataFrame:
    """Pivot to one row per entity and period, with a column of means for each of ``labels``.

    Each label is first resolved to one indicator code in the catalog, so that the scan skips all
    other indicators and a single aggregation both averages and pivots.
    """
    catalog_entries = catalog.filter(col("label").isin(list(labels)))
    codes = dict(
        catalog_entries.groupBy("label").agg(F.min("indicator_code")).collect()
    )
    code = col("indicator_code")
    return (
        filter_valid_observations(observations, spec)
        .filter(code.isin(list(codes.values())))
        .withColumns(
            {name: when(code == codes.get(name), col("value")) for name in labels}
        )
        .groupBy(*spec.keys)
        .agg(*[mean(name).alias(name) for name in labels])
        .withColumn(
            "n_indicators", count_true(column(name).isNotNull() for name in labels)
        )
    )


def get_top_entities(
    cells: DataFrame, spec: PanelSpec = DIABETES_OBESITY, k: int = 10
) -> DataFrame:
    """Return each indicator's top ``k`` entities by ``mean`` and by ``slope``.

    Series are scored with a window, which can reuse the shuffle and sort from
    ``aggregate_indicator_cells``. An aggregation would hold hash tables alongside that sort.
    """
    ranking_keys = ["indicator_code", "ranking"]
    window = Window.partitionBy(spec.entity, "indicator_code").orderBy(spec.period)
    scores = (
        cells.select(
            "indicator_code",
            spec.entity,
            mean("value", _unbounded_window(window)).alias("mean"),
            slope(
                "value", spec.period, spec.min_trend_points, _unbounded_window(window)
            ).alias("slope"),
            row_number().over(window).alias("_turn"),
        )
        .filter(col("_turn") == 1)
        .unpivot(["indicator_code", spec.entity], ["mean", "slope"], "ranking", "score")
        .filter(col("score").isNotNull())
    )
    ranked = top_k_per_group(
        scores, ranking_keys, ranking_sort_keys("score", spec.entity), k, "place"
    )
    return ranked.select(*ranking_keys, "place", spec.entity, "score")


def _profile_series_skew(
    values: DataFrame, series_keys: Sequence[str], spec: PanelSpec
) -> tuple[list[int], int, int]:
    """Return the ``key_hash`` of each hot series, and estimated total row and cell counts.

    A series is hot if it averages more than two records per study period. Its row count is capped
    at that threshold in the total, since it will be pre-aggregated.
    """
    first_period, last_period = spec.period_range
    hot_threshold = 2 * (last_period - first_period + 1)
    span = F.max(spec.period).cast("double") - F.min(spec.period) + 1
    totals = Observation()
    hot_series = (
        values.groupBy(key_hash(series_keys).alias("hash"))
        .agg(count("*").alias("n"), span.alias("span"))
        .observe(
            totals,
            F.sum(least("n", lit(hot_threshold))).alias("rows"),
            F.sum(least("n", "span").cast("long")).alias("cells"),
        )
        .filter(col("n") > hot_threshold)
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return (
        [row.hash for row in hot_series],
        totals.get["rows"] or 0,
        totals.get["cells"] or 0,
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself
    # makes the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))
