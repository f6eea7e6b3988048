import json
import re

import pytest

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.cli import JOBS, STREAMS, main
from epipanel.sources.dataset import update_schema
from tests.samples import (
    CORE_SCHEMA,
    SAMPLE_PANEL,
    make_fetch_documents,
    write_parquet_file,
    update,
)
from tests.support import collect_sorted_rows

OTHER_STUDY = {
    "target_feed": {
        "code": "PRESSURE",
        "measure": "raised_pressure",
        "suffix": "_pressure",
    },
    "feature_feed": {"code": "SALT", "measure": "excess_salt", "suffix": "_salt"},
    "lag_prefix": "salt_lag_",
    "entity": "district",
    "period": "season",
    "region": "province",
    "lags": [2],
}


@pytest.mark.parametrize("command", ["run", "query", *JOBS, *STREAMS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0 and "positional arguments" in capsys.readouterr().out
    )


def test_stages_run_individually_with_custom_study(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for code, document in zip(
        ["PRESSURE", "SALT"], make_fetch_documents(1, SAMPLE_PANEL)
    ):
        (tmp_path / "in" / f"{code}.json").write_text(document[-1])
    (tmp_path / "study.json").write_text(json.dumps(OTHER_STUDY))

    for command, *relative_paths in [
        ("ingest --layout files --strict", "in", "raw.parquet"),
        ("validate", "raw.parquet"),
        ("correlate", "raw.parquet"),
        ("vif", "raw.parquet"),
        ("clean", "raw.parquet", "clean"),
        ("features", "clean", "features"),
        ("explore", "features", "report"),
        ("train", "features", "models"),
    ]:
        paths = [str(tmp_path / relative_path) for relative_path in relative_paths]
        assert (
            main([*command.split(), *paths, "--study", str(tmp_path / "study.json")])
            == 0
        )

    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert clean_df.columns[:3] == ["district", "season", "province"]
    terms = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "models" / "coefficients")), "term"
    )
    assert terms == [("excess_salt_scaled",), ("intercept",), ("salt_lag_2y_scaled",)]


def test_invalid_input_returns_exit_code_one(spark, tmp_path, capsys):
    duplicates_path = write_parquet_file(
        tmp_path / "raw.parquet", SAMPLE_PANEL * 2, CORE_SCHEMA
    )
    assert main(["validate", duplicates_path]) == 1
    assert "unique_key" in capsys.readouterr().err
    assert main(["features", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert main(["preview", str(tmp_path / "absent")]) == 0


def test_stream_upsert_prints_result(spark, tmp_path, capsys):
    updates = [update(1, "NEW", 2000, 1.0, 1.0)]
    updates_path = write_parquet_file(
        tmp_path / "log.parquet", updates, update_schema(STUDY)
    )
    panel_path = write_parquet_file(
        tmp_path / "clean.parquet", SAMPLE_PANEL[:1], CORE_SCHEMA
    )
    assert main(["stream-upsert", updates_path, panel_path, str(tmp_path / "job")]) == 0
    assert re.search(r"NEW\|2000\| +1.0\| +1.0\|", capsys.readouterr().out)


def test_query_writes_result(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_path = str(tmp_path / "top")
    assert (
        main(["query", "fastest_rising_countries", data_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10
