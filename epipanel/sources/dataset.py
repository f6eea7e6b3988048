"""Dataset schemas and loaders. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from epipanel.sources.filesystem import join_path
from epipanel.sources.tables import read_parquet
from epipanel.spec import PanelSpec

# Schema of a feed record, with fields in the order the feeds publish them.
RECORD_SCHEMA = StructType(
    [
        StructField("Id", LongType()),
        StructField("IndicatorCode", StringType()),
        StructField("SpatialDimType", StringType()),
        StructField("SpatialDim", StringType()),
        StructField("ParentLocationCode", StringType()),
        StructField("TimeDimType", StringType()),
        StructField("ParentLocation", StringType()),
        StructField("Dim1Type", StringType()),
        StructField("TimeDim", LongType()),
        StructField("Dim1", StringType()),
        StructField("Dim2Type", StringType()),
        StructField("Dim2", StringType()),
        StructField("Dim3Type", StringType()),
        StructField("Dim3", StringType()),
        StructField("DataSourceDimType", StringType()),
        StructField("DataSourceDim", StringType()),
        StructField("Value", StringType()),
        StructField("NumericValue", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Comments", StringType()),
        StructField("Date", StringType()),
        StructField("TimeDimensionValue", StringType()),
        StructField("TimeDimensionBegin", StringType()),
        StructField("TimeDimensionEnd", StringType()),
    ]
)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("document_id", LongType()),
        StructField("fetch_id", LongType()),
        StructField("indicator_code", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)


def update_schema(spec: PanelSpec) -> StructType:
    """Return the schema of the update log, whose entries replace panel rows."""
    return StructType(
        [
            StructField("update_id", LongType()),
            StructField(spec.entity, StringType()),
            StructField(spec.period, LongType()),
            StructField(spec.target, DoubleType()),
            StructField(spec.feature, DoubleType()),
            StructField("published_at", TimestampNTZType()),
            StructField("received_at", TimestampNTZType()),
        ]
    )


def scoring_schema(spec: PanelSpec) -> StructType:
    """Return the schema of feature rows submitted for scoring."""
    return StructType(
        [
            StructField("row_id", LongType()),
            StructField(spec.entity, StringType()),
            StructField(spec.period, LongType()),
            StructField(spec.feature, DoubleType()),
            StructField("received_at", TimestampNTZType()),
        ]
    )


def stream_schemas(spec: PanelSpec) -> dict[str, StructType]:
    """Return the declared schema of each table that can be read as a stream."""
    return {
        "feed_documents": DOCUMENT_SCHEMA,
        "observations": RECORD_SCHEMA,
        "panel_updates": update_schema(spec),
        "scoring_rows": scoring_schema(spec),
    }


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition ``df`` across all cores if it has at most half as many partitions as cores.

    Long text compresses so well that one input split can take minutes to parse. A large table
    already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_key)
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )
