"""Read and parse landed feed documents: JSON bodies of the form ``{"value": [record, ...]}``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from epipanel.sources.dataset import RECORD_SCHEMA, spread
from epipanel.sources.tables import read_parquet, require_path

ALL_FIELDS = tuple(RECORD_SCHEMA.names)

_FIRST_HTTP_ERROR = 400
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_DOCUMENT_PATH_PATTERN = r"(?:/(\d{1,18}))?/([^/]+)\.json\z"
# Randomly generated so it cannot collide with a field in a response body.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex}"


def read_documents(spark: SparkSession, path: str, layout: str = "table") -> DataFrame:
    """Read documents at ``path``, stored as a Parquet ``table`` or a directory of JSON ``files``."""
    if layout == "files":
        return read_document_files(spark, path)
    if layout == "table":
        return spread(read_parquet(spark, path), "document_id")
    raise ValueError(f"Unknown document layout {layout!r}; use 'table' or 'files'")


def read_document_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read responses saved as ``<fetch id>/<indicator code>.json`` into a document table.

    Files that are not in a numbered directory are assigned to fetch 0.
    """
    require_path(spark, directory)
    files_df = spark.read.text(
        directory, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = col("_metadata.file_path")
    fetch_id = regexp_extract(path, _DOCUMENT_PATH_PATTERN, 1).try_cast("long")
    return files_df.select(
        xxhash64(path).alias("document_id"),
        coalesce(fetch_id, lit(0)).alias("fetch_id"),
        regexp_extract(path, _DOCUMENT_PATH_PATTERN, 2).alias("indicator_code"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def parse_documents(
    documents: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse each document into one row with its ``status``, ``n_records`` and typed ``records``.

    The status is ``failed`` (missing or error HTTP status), ``malformed`` (not exactly one complete
    JSON object with an array under ``value``), ``empty`` or ``ok``. Only ``fields`` are parsed. A
    field that is missing or has the wrong type becomes null without invalidating the document.
    """
    schema = StructType([RECORD_SCHEMA[name] for name in fields])
    id_cols = ["document_id", "fetch_id", "indicator_code"]
    is_http_ok = coalesce(col("http_status") < _FIRST_HTTP_ERROR, lit(False))

    # Most bodies parse in a single pass. Only the rest fall back to per-record parsing, which
    # distinguishes a malformed document from a valid one containing a field of the wrong type.
    typed_records = _extract_value_array(col("typed"))
    fallback_records = transform(
        _extract_value_array(col("untyped")), lambda x: _decode_record(x, schema)
    )
    parsed_df = (
        documents.withColumn("typed", when(is_http_ok, _decode_body(schema)))
        .withColumn(
            "untyped",
            when(is_http_ok & typed_records.isNull(), _decode_body(StringType())),
        )
        .withColumn("records", coalesce(typed_records, fallback_records))
    )
    n_records = array_size("records").cast("long")
    status = (
        when(~is_http_ok, "failed")
        .when(n_records.isNull(), "malformed")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    result_df = parsed_df.withColumns({"status": status, "n_records": n_records})
    return result_df.select(*id_cols, "status", "n_records", "records")


def flatten_records(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode documents into one row per record, with document columns and a 1-based ``record_no``.

    With ``keep_empty``, a document without records produces one row with null record fields.
    """
    document_cols = [name for name in parsed_df.columns if name != "records"]
    # A plain explode makes Catalyst add a size filter that parses every body a second time.
    exploded_df = parsed_df.select(
        *document_cols, posexplode_outer("records").alias("place", "record")
    )
    if not keep_empty:
        exploded_df = exploded_df.filter(col("place").isNotNull())
    return exploded_df.select(
        *document_cols, (col("place") + 1).alias("record_no"), "record.*"
    )


def _decode_body(element_type: DataType) -> Column:
    # Spark ignores trailing content after the first JSON value. Wrap the body in an array and append
    # a sentinel, which is the second element only if the body is exactly one complete JSON value.
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        col("body"),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    entry_schema = (
        StructType()
        .add("value", ArrayType(element_type))
        .add(_SENTINEL_FIELD, BooleanType())
    )
    schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(entry_schema))
        .add("fault", StringType())
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _decode_record(record_json: Column, schema: StructType) -> Column:
    # Strip the trailing ".0", or Spark would treat year 2000.0 or ID 7.0 as a type mismatch.
    normalised_json = regexp_replace(
        record_json, r'("(?:Id|TimeDim)":-?\d+)\.0(?=[,}])', "$1"
    )
    return from_json(normalised_json, schema, _STRICT_JSON_OPTIONS)


def _extract_value_array(parsed: Column) -> Column:
    body, sentinel = (get(parsed[_SENTINEL_FIELD], index) for index in (0, 1))
    return when(sentinel[_SENTINEL_FIELD] & parsed["fault"].isNull(), body["value"])
