import json

import pytest

from epipanel import Feed
from epipanel.errors import DataError, IncompleteFetchError
from epipanel.operators import ingest
from epipanel.plans import ingestion
from epipanel.sources.dataset import DOCUMENT_SCHEMA
from epipanel.sources.feeds import flatten_records, parse_documents
from tests.samples import (
    DIABETES,
    OBESITY,
    make_document,
    documents,
    make_fetch_documents,
    write_parquet_file,
    observations,
    record,
)
from tests.support import collect_sorted_rows

SINGLE_RECORD_BODY = '{"value":[{"Id":1}]}'

# Synthetic response bodies, most of them deliberately malformed.
STATUS_BY_BODY = {
    SINGLE_RECORD_BODY: "ok",
    ' {\n  "other": [1, {"value": 2}],\n  "value": [ {"Id": 1} ]\n}\n': "ok",
    '{"value":[{"Id":"n/a"}]}': "ok",
    '{"value":[null]}': "ok",
    '{"value":[]}': "empty",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "<html></html>": "malformed",
    '{"Value":[{"Id":1}]}': "malformed",
    '{"value":"pending"}': "malformed",
    '{"value":"[{}]"}': "malformed",
    '{"value":{"Id":1}}': "malformed",
    '{"value":[{"Id":1},{"Id"': "malformed",
    '{"value":[{"Id":1}]': "malformed",
    '{"value":[{"Id":1},]}': "malformed",
    '{"value":[{"Id":1,"Low":NaN}]}': "malformed",
    '{"value":[{"Comments":"open\n,"Id":1}]}': "malformed",
    "{'value':[{'Id':1}]}": "malformed",
    f"[{SINGLE_RECORD_BODY}]": "malformed",
    f"{SINGLE_RECORD_BODY} and more": "malformed",
    f"{SINGLE_RECORD_BODY},{SINGLE_RECORD_BODY}": "malformed",
    SINGLE_RECORD_BODY + "]}": "malformed",
    SINGLE_RECORD_BODY + '],"x":[1': "malformed",
    SINGLE_RECORD_BODY + ',{"x":[1': "malformed",
}


def test_only_well_formed_documents_yield_records(spark):
    rows = [make_document(n, DIABETES, body) for n, body in enumerate(STATUS_BY_BODY)]
    parsed = parse_documents(documents(spark, rows))
    statuses = [
        status for _, status in collect_sorted_rows(parsed, "fetch_id", "status")
    ]
    assert dict(zip(STATUS_BY_BODY, statuses)) == STATUS_BY_BODY
    assert collect_sorted_rows(flatten_records(parsed), "status") == [("ok",)] * 4


def test_error_or_missing_http_status_fails_despite_valid_body(spark):
    rows = [
        make_document(n, DIABETES, SINGLE_RECORD_BODY, code)
        for n, code in enumerate([399, 400, 503, None])
    ]
    assert collect_sorted_rows(
        parse_documents(documents(spark, rows)), "fetch_id", "status", "n_records"
    ) == [
        (0, "ok", 1),
        *[(n, "failed", None) for n in (1, 2, 3)],
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records = [
        {
            "NumericValue": "n/a",
            "Id": 2**63 - 1,
            "Comments": 'a\n"é😀"',
            "Flags": {"Id": 5},
        },
        {"Id": 2, "NumericValue": 7, "numericvalue": 1, "TimeDim": 2000.0},
        {"Id": 3.0, "NumericValue": "NaN", "TimeDim": "2000"},
        "no record",
        {"Id": 5, "NumericValue": 0.1 + 0.2, "TimeDim": [1]},
    ]
    flattened = flatten_records(
        parse_documents(documents(spark, [make_document(1, DIABETES, records)]))
    )
    assert collect_sorted_rows(
        flattened, "record_no", "Id", "NumericValue", "TimeDim", "Comments"
    ) == [
        (1, 2**63 - 1, None, None, 'a\n"é😀"'),
        (2, 2, 7.0, 2000, None),
        (3, 3, None, None, None),
        (4, None, None, None, None),
        (5, 5, 0.1 + 0.2, None, None),
    ]


def test_join_is_null_safe_fans_out_duplicates_and_filters_to_both_sexes(spark):
    shared = [
        record("AAA", 2000, 1.0),
        record("AAA", 2000, 2.0),
        record(None, None, 3.0, ParentLocation=None),
        record("BBB", 2000, 4.0, Dim1="SEX_MLE"),
        record("BBB", 2000, 4.0, Dim1=None),
    ]
    targets = [*shared, record("CCC", 2000, 5.0), record("DDD", 2000, 6.0)]
    features = [
        *shared,
        record("CCC", 2000, 5.0, ParentLocation=None),
        record("DDD ", 2000, 6.0),
    ]
    observations_df = observations(
        spark, targets + [r | {"IndicatorCode": OBESITY} for r in features]
    )

    joined = ingest.join_observations(observations_df)
    assert len(joined.columns) == 46
    assert collect_sorted_rows(
        joined, "country_code", "target_diabetes", "feature_obesity"
    ) == [
        (None, 3.0, 3.0),
        *[("AAA", target, feature) for target in (1.0, 2.0) for feature in (1.0, 2.0)],
    ]
    assert collect_sorted_rows(
        ingest.audit_join_keys(observations_df), "country_code", "n_joined", "problem"
    ) == [
        ("AAA", 4, "multiplied"),
        ("CCC", 0, "no_diabetes"),
        ("CCC", 0, "no_obesity"),
        ("DDD", 0, "no_obesity"),
        ("DDD ", 0, "no_diabetes"),
    ]


def test_measure_name_colliding_with_suffixed_column_raises(spark):
    with pytest.raises(DataError, match="high_salt"):
        ingest.prepare_feed_for_join(
            observations(spark, []), Feed("SALT", "high_salt", "_salt")
        )


FETCHES = [
    *make_fetch_documents(1, [("AAA", 2000, 5.0, 10.0)]),
    make_document(2, DIABETES, [record("AAA", 2000, 6.0)]),
    make_document(3, DIABETES, []),
    make_document(3, OBESITY, [record("AAA", 2000, 11.0)]),
    make_document(4, "OTHER", [record("AAA", 2000, 1.0)]),
]


def test_ingest_reports_incomplete_fetches_and_writes_complete_ones(
    spark, tmp_path, caplog
):
    source_path = write_parquet_file(tmp_path / "in.parquet", FETCHES, DOCUMENT_SCHEMA)
    raw_path = str(tmp_path / "raw")
    result = ingestion.ingest(spark, source_path, raw_path)
    assert (result.n_complete, result.n_incomplete, result.raw.n_columns) == (1, 3, 47)
    assert "3 fetches are incomplete" in caplog.text
    assert collect_sorted_rows(result.completeness.frame.filter("fetch_id > 1")) == [
        (2, OBESITY, "absent", None, False),
        (2, DIABETES, "ok", 1, False),
        (3, OBESITY, "ok", 1, False),
        (3, DIABETES, "empty", 0, False),
        (4, OBESITY, "absent", None, False),
        (4, DIABETES, "absent", None, False),
    ]

    incomplete_path = write_parquet_file(
        tmp_path / "broken.parquet", FETCHES[2:3], DOCUMENT_SCHEMA
    )
    with pytest.raises(IncompleteFetchError, match=f"Fetch 2: {OBESITY} absent"):
        ingestion.ingest(spark, incomplete_path, raw_path, strict=True)
    assert collect_sorted_rows(
        spark.read.parquet(raw_path), "fetch_id", "target_diabetes"
    ) == [(1, 5.0)]
    assert ingestion.ingest(spark, incomplete_path, raw_path).raw.n_rows == 0


def test_records_are_extracted_regardless_of_fetch_completeness(spark, tmp_path):
    source_path = write_parquet_file(tmp_path / "in.parquet", FETCHES, DOCUMENT_SCHEMA)
    table = ingestion.extract_records(spark, source_path, str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records" / "status=ok"))
    assert collect_sorted_rows(records, "fetch_id") == [(1,), (1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(
        table.frame.filter("status != 'ok'"), "document_id", "status"
    ) == [(31, "empty")]


def test_landed_json_files_are_ingested(spark, tmp_path):
    for folder, value in [(tmp_path / "in", 1.0), (tmp_path / "in" / "7", 2.0)]:
        folder.mkdir()
        for code in (DIABETES, OBESITY):
            body = json.dumps({"value": [record("AAA", 2000, value)]}, indent=2)
            (folder / f"{code}.json").write_text(body)
    result = ingestion.ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "raw"), layout="files"
    )
    assert collect_sorted_rows(result.raw.frame, "fetch_id", "feature_obesity") == [
        (0, 1.0),
        (7, 2.0),
    ]


def test_csv_files_are_cast_to_schema_or_rejected_entirely(spark, tmp_path):
    header = "country_code,year,target_diabetes,feature_obesity\n"
    # Synthetic files with deliberately invalid content.
    files = {
        "plain.csv": header + "AAA,2000.0, 1.5 ,1e1\n\nNA,2019/20,1.5d,NaN\nbbb ,1900",
        "mix.csv": 'note,feature_obesity,"year",target_diabetes,country_code\r\n"a,\n",1,2,3,C\r\n',
        "bare.csv": header,
        "half.csv": header + "AAA,2000,1,1\nAAA,2000.5,1,1\n",
        "case.csv": header.title() + "AAA,2000,1,1\n",
        "other.txt": header + "AAA,2000,1,1\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    tables = ingestion.load_exports(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", layout="files"
    )
    assert collect_sorted_rows(tables.accepted.frame.drop("file_id")) == [
        (None, None, None, None),
        ("AAA", 2000, 1.5, 10.0),
        ("C", 2, 3.0, 1.0),
        ("bbb ", 1900, None, None),
    ]
    reasons = [
        reason for (reason,) in collect_sorted_rows(tables.refused.frame, "reason")
    ]
    assert reasons == ["fractional_year", "missing_column", "unsupported_format"]
