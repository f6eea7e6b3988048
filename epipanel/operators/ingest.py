"""Parse two indicator feeds and join their records into a panel."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    forall,
    inline,
    lit,
    struct,
    when,
)

from epipanel.errors import DataError
from epipanel.operators.joins import join_splitting_hot_keys
from epipanel.sources.feeds import ALL_FIELDS, flatten_records, parse_documents
from epipanel.spec import DIABETES_OBESITY, Feed, PanelSpec

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def parse_feeds(
    documents: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    fields: Sequence[str] = ALL_FIELDS,
) -> DataFrame:
    """Parse the study's two feeds, keeping only records for the study population.

    Each document's status and record count are computed before that filter. Bodies of other feeds
    are not decoded.
    """
    is_required = col("indicator_code").isin(spec.feed_codes)
    parsed = parse_documents(
        documents.withColumn("body", when(is_required, col("body"))), fields
    )
    return parsed.withColumn(
        "records", F.filter("records", lambda r: r["Dim1"] == spec.population)
    )


def check_feed_completeness(
    parsed: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Return the status (``absent`` if missing) and record count per fetch and required feed.

    ``fetch_complete`` is true when both feeds of the fetch are ``ok``.
    """

    def build_feed_status(code: str) -> Column:
        def max_for_feed(name: str) -> Column:
            return F.max(when(col("indicator_code") == code, col(name)))

        return struct(
            lit(code).alias("indicator_code"),
            coalesce(max_for_feed("status"), lit("absent")).alias("status"),
            max_for_feed("n_records").alias("n_records"),
        )

    fetches = parsed.groupBy("fetch_id").agg(
        array(*map(build_feed_status, spec.feed_codes)).alias("feeds")
    )
    is_complete = forall("feeds", lambda feed: feed["status"] == "ok")
    return fetches.select(
        "fetch_id", inline("feeds"), is_complete.alias("fetch_complete")
    )


def filter_population(
    records: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Filter records to the study population, by default both sexes combined."""
    return records.filter(col("Dim1") == spec.population)


def standardize_keys(
    records: DataFrame, measure: str, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Rename the entity, period, region and value columns to match the panel schema."""
    return records.withColumnsRenamed(
        {
            "SpatialDim": spec.entity,
            "TimeDim": spec.period,
            "ParentLocation": spec.region,
            "NumericValue": measure,
        }
    )


def join_keys(spec: PanelSpec = DIABETES_OBESITY) -> list[str]:
    """Return the join keys between the target and feature feeds."""
    return [spec.entity, spec.period, "Dim1", spec.region]


def prepare_feed_for_join(
    records: DataFrame,
    feed: Feed,
    spec: PanelSpec = DIABETES_OBESITY,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Filter a feed to the study population, rename its keys and measure, and suffix the rest."""
    standardized = standardize_keys(
        filter_population(records, spec), feed.measure, spec
    )
    unsuffixed_cols = {*extra_keys, *join_keys(spec), feed.measure}
    names = [
        name if name in unsuffixed_cols else name + feed.suffix
        for name in standardized.columns
    ]
    if [name.lower() for name in names].count(feed.measure.lower()) > 1:
        raise DataError(
            f"The measure {feed.measure} is named like one of its feed's own fields"
        )
    return standardized.toDF(*names)


def join_observations(
    observations: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    join: JoinFunction = join_splitting_hot_keys,
) -> DataFrame:
    """Inner join target and feature records on ``join_keys``.

    The join is null-safe. A key with m target and n feature records produces m * n rows.
    """
    target, feature = (
        prepare_feed_for_join(
            observations.filter(col("IndicatorCode") == feed.code), feed, spec
        )
        for feed in spec.feeds
    )
    return join(target, feature, join_keys(spec))


def join_fetches(
    parsed: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    join: JoinFunction = join_splitting_hot_keys,
) -> DataFrame:
    """Join target and feature records within each fetch. Incomplete fetches produce no rows.

    ``parsed`` is read more than once, so cache or materialize it first.
    """
    return join_fetch_records(flatten_records(parsed), spec, join)


def join_fetch_records(
    records: DataFrame,
    spec: PanelSpec = DIABETES_OBESITY,
    join: JoinFunction = join_splitting_hot_keys,
) -> DataFrame:
    """Join target and feature records within each fetch, given ``flatten_records`` output."""
    fields = [name for name in records.columns if name in ALL_FIELDS]

    def build_join_side(feed: Feed) -> DataFrame:
        feed_records = records.filter(
            (col("indicator_code") == feed.code) & col("record_no").isNotNull()
        )
        return prepare_feed_for_join(
            feed_records.select("fetch_id", *fields), feed, spec, ["fetch_id"]
        )

    target, feature = map(build_join_side, spec.feeds)
    return join(target, feature, ["fetch_id", *join_keys(spec)])


def audit_join_keys(
    observations: DataFrame, spec: PanelSpec = DIABETES_OBESITY
) -> DataFrame:
    """Use per-key counts to find keys that are unmatched or fan out in ``join_observations``."""
    code = col("IndicatorCode")
    records = filter_population(observations.filter(code.isin(spec.feed_codes)), spec)
    counts = (
        standardize_keys(records, "amount", spec)
        .groupBy(*spec.keys, spec.region)
        .agg(
            *[
                count_if(code == feed.code).alias(f"n{feed.suffix}")
                for feed in spec.feeds
            ]
        )
    )
    n_target, n_feature = (col(f"n{feed.suffix}") for feed in spec.feeds)
    problem = (
        when(n_target == 0, f"no{spec.target_feed.suffix}")
        .when(n_feature == 0, f"no{spec.feature_feed.suffix}")
        .otherwise("multiplied")
    )
    audited = counts.withColumns({"n_joined": n_target * n_feature, "problem": problem})
    return audited.filter(col("n_joined") != 1)
