import pytest
from pyspark.sql.functions import lit

from epipanel import DIABETES_OBESITY as STUDY
from epipanel.operators import revisions
from epipanel.operators.lags import add_feature_lags
from epipanel.operators.selection import series_rows
from epipanel.plans import maintenance
from epipanel.sources.dataset import update_schema
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.tables import create_small_dataframe
from tests.samples import (
    CORE_SCHEMA,
    SAMPLE_PANEL,
    core,
    day,
    write_parquet_file,
    update,
)
from tests.support import NAN, assert_same_rows, collect_sorted_rows

PANEL = [("A", 2000, 1.0, 1.0), ("A", 2001, NAN, 2.0), (None, None, 3.0, 3.0)]
UPDATES = [
    update(1, "A", 2000, 5.0, 5.0, published=2),
    update(2, "A", 2000, NAN, 6.0, published=2),
    update(2, "A", 2000, NAN, 6.0, published=2),
    update(3, "A", 2000, 7.0, 7.0, published=1, received=9),
    update(4, "A", 2000, 8.0, 8.0, published=None),
    update(5, "a", 2000, 9.0, 9.0),
    update(6, "A", 2000, 101.0, 1.0, published=5),
    update(7, None, 2025, 1.0, -1.0),
]
EXPECTED_MERGED_ROWS = [
    (None, None, 3.0, 3.0, None, "kept"),
    ("A", 2000, None, 6.0, 2, "updated"),
    ("A", 2001, None, 2.0, None, "kept"),
    ("a", 2000, 9.0, 9.0, 5, "inserted"),
]


def updates(spark, rows=UPDATES):
    return create_small_dataframe(spark, rows, update_schema(STUDY))


def test_upsert_applies_latest_updates_idempotently_and_quarantines_invalid_ones(
    spark, tmp_path
):
    clean_path = write_parquet_file(tmp_path / "clean.parquet", PANEL, CORE_SCHEMA)
    updates_path = write_parquet_file(
        tmp_path / "updates.parquet", UPDATES, update_schema(STUDY)
    )
    for expected in (
        EXPECTED_MERGED_ROWS,
        [*EXPECTED_MERGED_ROWS[:3], ("a", 2000, 9.0, 9.0, 5, "updated")],
    ):
        merged = maintenance.upsert(
            spark, clean_path, updates_path, str(tmp_path / "panel")
        )
        assert collect_sorted_rows(merged.drop("published_at")) == expected
    rejected = spark.read.parquet(str(tmp_path / "panel_rejected.parquet"))
    assert collect_sorted_rows(rejected, "update_id", "reasons") == [
        (6, "target_range"),
        (7, "missing_country,feature_range,year_range"),
    ]


def test_actions_describe_the_current_merge(spark, tmp_path):
    clean_path = write_parquet_file(tmp_path / "clean.parquet", PANEL, CORE_SCHEMA)
    second_batch = [UPDATES[0], update(8, "B", 2000, 1.0, 1.0)]
    for name, rows in [("first", UPDATES), ("second", second_batch)]:
        updates_path = write_parquet_file(
            tmp_path / f"{name}.parquet", rows, update_schema(STUDY)
        )
        merged = maintenance.upsert(
            spark, clean_path, updates_path, str(tmp_path / "panel")
        )
    expected = [(*row[:4], None, "kept") for row in EXPECTED_MERGED_ROWS] + [
        ("B", 2000, 1.0, 1.0, 8, "inserted")
    ]
    assert_same_rows(merged.drop("published_at"), expected)


def test_stale_update_does_not_overwrite_newer_update(spark, tmp_path):
    panel = maintenance.StoredPanel(spark, str(tmp_path / "panel")).start_from(
        core(spark, PANEL)
    )
    panel.merge(updates(spark, UPDATES[1:2]), str(tmp_path / "rejected"))
    written = panel.merge(
        updates(spark, UPDATES[:1] + UPDATES[3:]), str(tmp_path / "rejected")
    )
    assert collect_sorted_rows(written, "update_id") == [(5,)]
    assert collect_sorted_rows(panel.read().drop("published_at")) == [
        row[:-1] for row in EXPECTED_MERGED_ROWS
    ]


def test_incremental_lag_refresh_matches_full_rebuild(spark, tmp_path):
    update_rows = [
        update(1, "BBB", 2002, 11.5, 30.0),
        update(2, "AAA", 2001, 9.9, 11.0),
        update(3, "CCC", 2002, None, 21.0),
        update(4, "NEW", 2000, None, None),
    ]
    clean_path = write_parquet_file(
        tmp_path / "clean.parquet", SAMPLE_PANEL + PANEL[2:], CORE_SCHEMA
    )
    updates_path = write_parquet_file(
        tmp_path / "log.parquet", update_rows, update_schema(STUDY)
    )
    lags_path = str(tmp_path / "lags")
    changes = maintenance.refresh_lags(spark, clean_path, updates_path, lags_path)
    assert collect_sorted_rows(changes, "country_code", "year", "change") == [
        ("AAA", 2001, "changed"),
        ("BBB", 2002, "new"),
        *[("BBB", year, "changed") for year in (2003, 2004, 2005)],
        ("NEW", 2000, "new"),
    ]
    assert maintenance.refresh_lags(
        spark, clean_path, updates_path, lags_path
    ).isEmpty()

    merged = maintenance.upsert(
        spark, clean_path, updates_path, str(tmp_path / "panel")
    )
    stored = KeyedTable(spark, lags_path, STUDY.keys).read().drop(*revisions.PRECEDENCE)
    assert_same_rows(stored, add_feature_lags(series_rows(merged)))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (0, 2, 1)], ids=str)
def test_lag_refresh_is_independent_of_batch_order(spark, tmp_path, order):
    # The last batch repeats the first batch's values, so only its later publication time matters.
    batches = [
        [
            update(1, "AAA", 2001, 9.0, 9.0, published=1),
            update(2, "BBB", 2002, 1.0, 1.0),
        ],
        [
            update(3, "AAA", 2001, 5.0, 5.0, published=2),
            update(4, "BBB", 2002, 2.0, 2.0),
        ],
        [update(5, "AAA", 2001, 9.0, 9.0, published=3)],
    ]
    clean_path = write_parquet_file(
        tmp_path / "clean.parquet", SAMPLE_PANEL, CORE_SCHEMA
    )
    lags_path = str(tmp_path / "lags")
    for batch_index in order:
        updates_path = write_parquet_file(
            tmp_path / f"{batch_index}.parquet",
            batches[batch_index],
            update_schema(STUDY),
        )
        maintenance.refresh_lags(spark, clean_path, updates_path, lags_path)
    revised = [
        SAMPLE_PANEL[0],
        ("AAA", 2001, 9.0, 9.0),
        ("BBB", 2002, 2.0, 2.0),
        *SAMPLE_PANEL[2:],
    ]
    stored = KeyedTable(spark, lags_path, STUDY.keys).read().drop(*revisions.PRECEDENCE)
    assert_same_rows(stored, add_feature_lags(series_rows(core(spark, revised))))


def test_version_history_is_unchanged_when_key_is_split_across_tasks(spark):
    expected = [
        ("A", 2000, 1, None, None, None, False),
        ("A", 2000, 2, 4, None, day(1), False),
        ("A", 2000, 3, 3, day(1), day(2), False),
        ("A", 2000, 4, 1, day(2), day(2), False),
        ("A", 2000, 5, 2, day(2), None, True),
        ("A", 2001, 1, None, None, None, True),
        ("a", 2000, 1, 5, day(0), None, True),
    ]
    inputs = core(spark, PANEL), updates(spark)
    for rows_per_task in (1000, 2):
        history = revisions.build_version_history(*inputs, rows_per_task=rows_per_task)
        assert collect_sorted_rows(history.drop(*STUDY.measures)) == expected


def test_panel_as_of_excludes_updates_received_after_cutoff(spark):
    cutoff = lit(str(day(1.5))).cast("timestamp_ntz")
    snapshot = revisions.panel_as_of(core(spark, PANEL), updates(spark), cutoff)
    assert collect_sorted_rows(snapshot, "country_code", "year", "update_id") == [
        (None, None, None),
        ("A", 2000, 4),
        ("A", 2001, None),
        ("a", 2000, 5),
    ]


def test_revision_summary_distinguishes_changed_new_and_withdrawn_values(spark):
    assert collect_sorted_rows(
        revisions.summarise_revisions(core(spark, PANEL), updates(spark))
    ) == [
        (2000, "feature_obesity", 1, 0, 1, 5.0, 5.0),
        (2000, "target_diabetes", 1, 1, 0, None, None),
    ]
