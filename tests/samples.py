"""Small test datasets. All countries, values and documents are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.sources.dataset import DOCUMENT_SCHEMA, RECORD_SCHEMA
from epipanel.sources.tables import create_small_dataframe
from tests.support import NAN

DIABETES, OBESITY = STUDY.feed_codes

CORE_SCHEMA = (
    "country_code string, year long, target_diabetes double, feature_obesity double"
)
PANEL_SCHEMA = (
    f"{CORE_SCHEMA}, ParentLocation string, Low_diabetes double, High_diabetes double"
)

# AAA is complete. BBB trends down and is missing 2002. CCC has nulls and exactly five non-missing
# targets. DDD has the steepest upward trend but only four rows.
SAMPLE_PANEL = [
    ("AAA", 2000, 5.0, 10.0),
    ("AAA", 2001, 5.4, 11.0),
    ("AAA", 2002, 5.7, 13.0),
    ("AAA", 2003, 6.3, 14.0),
    ("AAA", 2004, 6.6, 17.0),
    ("AAA", 2005, 7.2, 18.0),
    ("AAA", 2006, 7.5, 22.0),
    ("BBB", 2000, 12.0, 30.0),
    ("BBB", 2001, 11.8, 29.0),
    ("BBB", 2003, 11.1, 31.0),
    ("BBB", 2004, 11.0, 27.0),
    ("BBB", 2005, 10.4, 28.0),
    ("BBB", 2006, 10.3, 24.0),
    ("CCC", 2000, 8.0, None),
    ("CCC", 2001, 8.9, 20.0),
    ("CCC", 2002, NAN, 21.0),
    ("CCC", 2003, 10.2, 25.0),
    ("CCC", 2004, None, 23.0),
    ("CCC", 2005, 12.1, 26.0),
    ("CCC", 2006, 12.8, 32.0),
    ("DDD", 2002, 20.0, 40.0),
    ("DDD", 2003, 22.0, 41.0),
    ("DDD", 2004, 24.0, 45.0),
    ("DDD", 2005, 26.0, 44.0),
]


def core(spark: SparkSession, rows=SAMPLE_PANEL) -> DataFrame:
    return create_small_dataframe(spark, rows, CORE_SCHEMA)


def make_random_panel(
    n_countries: int = 40, seed: int = 0, curve: float = 0.0
) -> list[tuple]:
    """Rows of ``PANEL_SCHEMA`` with gaps, outliers, missing values, null keys and bad bounds."""
    rng = np.random.default_rng(seed)
    rows = [
        (None, 2001, 4.0, 9.0, "North", 3.0, 5.0),
        ("C000", None, 4.0, 9.0, None, None, None),
    ]
    for country_idx in range(n_countries):
        region = ["North", "South", "south", None][country_idx % 4]
        baseline = rng.uniform(4, 30)
        slope = rng.uniform(0, 0.5)
        offset = rng.normal(0, 1)
        start_year = int(rng.integers(1975, 2012))
        for year in range(start_year, int(rng.integers(start_year + 4, 2026))):
            obesity = baseline + slope * (year - start_year) + rng.normal(0, 0.6)
            diabetes = 4 + offset + 0.2 * obesity + curve * (obesity - 20) ** 2
            diabetes += rng.normal(0, 0.4)
            half_width = rng.uniform(0.2, 2) * rng.choice(
                [1, -1, 0], p=[0.94, 0.03, 0.03]
            )
            bounds = diabetes - half_width, diabetes + half_width
            outlier = diabetes + 25
            diabetes = rng.choice(
                [diabetes, outlier, NAN, None], p=[0.95, 0.01, 0.02, 0.02]
            )
            obesity = rng.choice([obesity, NAN, None], p=[0.98, 0.01, 0.01])
            if rng.random() > 0.04:
                rows.append(
                    (f"C{country_idx:03d}", year, diabetes, obesity, region, *bounds)
                )
    return [rows[index] for index in rng.permutation(len(rows))]


def build_expected_training_rows(rows: list[tuple], depth: int = 3) -> pd.DataFrame:
    """Return complete training rows from ``make_random_panel`` output, with predictors ``x0`` to ``x<depth>``."""
    columns = ["country", "year", "y", "x0", "region", "low", "high"]
    pdf = (
        pd.DataFrame(rows, columns=columns)
        .dropna(subset=["country", "year"])
        .sort_values("year")
    )
    for lag in range(1, depth + 1):
        pdf[f"x{lag}"] = pdf.groupby("country").x0.shift(lag)
    return pdf.dropna(subset=["y", *[f"x{lag}" for lag in range(depth + 1)]])


def record(country, year, value, **fields) -> dict:
    defaults = {
        "Dim1": "SEX_BTSX",
        "ParentLocation": "North",
        "ParentLocationCode": "N",
    }
    return {
        "SpatialDim": country,
        "TimeDim": year,
        "NumericValue": value,
        **defaults,
        **fields,
    }


def make_observation_rows(records: list[dict]) -> list[tuple]:
    records_with_ids = [
        {"Id": n, "IndicatorCode": DIABETES} | fields
        for n, fields in enumerate(records)
    ]
    return [
        tuple(fields.get(name) for name in RECORD_SCHEMA.names)
        for fields in records_with_ids
    ]


def observations(spark: SparkSession, records: list[dict]) -> DataFrame:
    return create_small_dataframe(spark, make_observation_rows(records), RECORD_SCHEMA)


def make_document(
    fetch_id: int, code: str, body: list | str | None, status: int | None = 200
) -> tuple:
    payload = json.dumps({"value": body}) if isinstance(body, list) else body
    document_id = 10 * fetch_id + {DIABETES: 1, OBESITY: 2}.get(code, 3)
    return document_id, fetch_id, code, datetime(2025, 1, 1), status, payload


def make_fetch_documents(fetch_id: int, panel: list[tuple]) -> list[tuple]:
    """Build the diabetes and obesity documents that produce the given core rows when joined."""

    def make_records(col_idx: int) -> list[dict]:
        return [
            record(*row[:2], None if pd.isna(row[col_idx]) else row[col_idx])
            for row in panel
        ]

    return [
        make_document(fetch_id, DIABETES, make_records(2)),
        make_document(fetch_id, OBESITY, make_records(3)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def day(offset_days: float | None) -> datetime | None:
    return (
        None
        if offset_days is None
        else datetime(2025, 1, 1) + timedelta(days=offset_days)
    )


def update(
    update_id, country, year, target, feature, published=0, received=None
) -> tuple:
    received_at = day((published or 0) if received is None else received)
    return update_id, country, year, target, feature, day(published), received_at


def write_parquet_file(path: Path, rows: list[tuple], schema: StructType | str) -> str:
    """Write ``rows`` to a single Parquet file to simulate input from an upstream system."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)
    return str(path)
