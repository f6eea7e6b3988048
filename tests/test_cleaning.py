import pytest

from epipanel.errors import DataError
from epipanel.operators import cleaning
from epipanel.plans.cleaning import clean
from epipanel.sources.tables import create_small_dataframe, write_table
from tests.samples import write_parquet_file
from tests.support import NAN, collect_sorted_rows

RAW_SCHEMA = (
    "`our.note` string, year string, Id_diabetes long, id_obesity long, Dim1 string,"
    " target_diabetes string, Low_obesity double, ParentLocationCode_diabetes string,"
    " ParentLocationCode_obesity string, country_code string"
)
RAW_ROWS = [
    ("a", "2000", 1, 1, "SEX_BTSX", " 1.5 ", NAN, "X", "X", "AAA"),
    ("b", "2000.0", 2, 2, "SEX_BTSX", "1e3", 1.0, "X", "Y", "AAA"),
    ("c", "x", 3, 3, "SEX_BTSX", "1.5d", None, None, "Y", "bbb "),
    ("d", None, 4, 4, "SEX_BTSX", "NaN", -1.0, None, None, None),
]


def test_clean_casts_known_columns_and_preserves_unknown_columns(
    spark, tmp_path, caplog
):
    table = clean(
        spark,
        write_parquet_file(tmp_path / "raw.parquet", RAW_ROWS, RAW_SCHEMA),
        str(tmp_path / "clean"),
    )
    assert table.frame.columns == [
        *(
            "country_code",
            "year",
            "ParentLocationCode",
            "target_diabetes",
            "Low_obesity",
        ),
        *("our.note", "id_obesity"),
    ]
    assert collect_sorted_rows(table.frame) == [
        (None, None, None, None, -1.0, "d", 4),
        ("AAA", 2000, "X", 1.5, None, "a", 1),
        ("AAA", 2000, "X", 1000.0, 1.0, "b", 2),
        ("bbb ", None, None, None, None, "c", 3),
    ]
    assert "3 rows have region codes" in caplog.text
    assert collect_sorted_rows(
        cleaning.clean_panel(table.frame)
    ) == collect_sorted_rows(table.frame)


def test_rejects_fractional_year_before_overwriting_output(spark, tmp_path):
    output_path = str(tmp_path / "clean")
    clean(
        spark,
        write_parquet_file(
            tmp_path / "good.parquet", [(2000.0,), (NAN,)], "year double"
        ),
        output_path,
    )
    with pytest.raises(DataError, match="2000.5"):
        clean(
            spark,
            write_parquet_file(tmp_path / "bad.parquet", [(2000.5,)], "year double"),
            output_path,
        )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(None,), (2000,)]


def test_two_null_region_codes_count_as_mismatch(spark):
    mismatches_df = cleaning.find_region_code_mismatches(
        create_small_dataframe(spark, RAW_ROWS + RAW_ROWS[1:2], RAW_SCHEMA)
    )
    assert collect_sorted_rows(mismatches_df) == [
        (None, None, 1, 0),
        (None, "Y", 1, 1),
        ("X", "Y", 2, 1),
    ]


@pytest.mark.parametrize(
    "output", ["data/raw", "data/./raw/", "data", "data/raw/inside"]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    raw_table = write_table(
        create_small_dataframe(spark, RAW_ROWS, RAW_SCHEMA), f"{tmp_path}/data/raw"
    )
    with pytest.raises(DataError, match="overlaps the input"):
        clean(spark, raw_table.path, clean_path=f"{tmp_path}/{output}")
    assert spark.read.parquet(raw_table.path).count() == len(RAW_ROWS)
