from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epipanel.errors import DataError
from epipanel.sources import filesystem, scratch
from epipanel.sources.keyed_table import KeyedTable
from epipanel.sources.tables import (
    read_by_suffix,
    read_parquet,
    create_small_dataframe,
    write_table,
)
from tests.samples import SAMPLE_PANEL, core
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def test_write_creates_directories_and_overwrites_existing_table(spark, tmp_path):
    path = str(tmp_path / "deep" / "er" / "panel.parquet")
    write_table(core(spark, [("OLD", 1999, 1.0, 1.0)]), path)
    table = write_table(core(spark), path, last=F.max("year"))
    assert (table.n_rows, table.n_columns, table.observed) == (24, 4, {"last": 2006})
    assert_same_rows(read_by_suffix(spark, path), SAMPLE_PANEL)


def test_write_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(DataError, match="notes.txt"):
            write_table(core(spark), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "_notes", "a=b.txt", "year=2000/notes.txt"]
)
def test_unrelated_file_among_many_part_files_blocks_overwrite(
    spark, tmp_path, foreign
):
    (tmp_path / "year=2000").mkdir()
    for i in range(1000):
        (tmp_path / f"part-{i:05d}.parquet").touch()
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(DataError, match=foreign):
        write_table(core(spark), str(tmp_path))
    assert (tmp_path / foreign).read_text() == "keep me"


def test_partitioned_table_can_be_overwritten_unless_it_is_the_input(spark, tmp_path):
    for _ in range(2):
        table = write_table(
            core(spark), str(tmp_path / "my panel"), partition_by=["year"]
        )
    with pytest.raises(DataError, match="overlaps the input"):
        write_table(table.frame.limit(1), f"file://{tmp_path}/other/../my panel/")
    assert table.frame.count() == 24


def test_empty_table_preserves_schema(spark, tmp_path):
    table = write_table(core(spark, []), str(tmp_path / "empty"))
    assert table.n_rows == 0
    assert read_parquet(spark, table.path).dtypes == core(spark).dtypes


def test_read_rejects_missing_paths_and_unsupported_suffixes(spark, tmp_path):
    for reader in (read_parquet, read_by_suffix):
        with pytest.raises(FileNotFoundError):
            reader(spark, str(tmp_path / "absent.parquet"))
    for file_name in ("panel.txt", "panel.CSV"):
        (tmp_path / file_name).write_text("year\n2000\n")
        with pytest.raises(DataError, match="neither"):
            read_by_suffix(spark, str(tmp_path / file_name))


def test_partially_written_table_cannot_be_read_but_can_be_overwritten(spark, tmp_path):
    write_table(core(spark), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(DataError, match="half written"):
        read_parquet(spark, str(tmp_path))
    write_table(core(spark), str(tmp_path))
    assert read_parquet(spark, str(tmp_path)).count() == 24


def test_csv_infers_schema_and_reads_na_and_empty_as_null(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text('name,year,value\n"a,""b""\nc",2000,NA\nd,,1.5\n"",2001,\n')
    df = read_by_suffix(spark, str(path))
    assert df.dtypes == [("name", "string"), ("year", "int"), ("value", "double")]
    assert collect_sorted_rows(df) == [
        (None, 2001, None),
        ('a,"b"\nc', 2000, None),
        ("d", None, 1.5),
    ]


def test_csv_recognizes_common_null_markers(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text("code,id,value\nNA,N/A,NULL\nb,5000000000,nan\nc,1,1e1\n")
    assert collect_sorted_rows(read_by_suffix(spark, str(path))) == [
        (None, None, None),
        ("b", 5_000_000_000, None),
        ("c", 1, 10.0),
    ]
    assert collect_sorted_rows(read_by_suffix(spark, str(path), missing=["NULL"]))[
        0
    ] == ("NA", "N/A", None)


@pytest.mark.parametrize(
    "last_note, is_split", [('"a, ""b"""', True), ('"a\nb"', False)]
)
def test_csv_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, last_note, is_split
):
    path = tmp_path / "panel.csv"
    path.write_text(
        "size,note\n" + '5" disk,plain\n' * 20_000 + f'3" disk,{last_note}\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        df = read_by_suffix(spark, str(path))
        assert (df.rdd.getNumPartitions() > 1, df.count()) == (is_split, 20_001)


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    def list_scratch_paths():
        checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
        return {*checkpoint_dir.glob("epipanel/*"), *checkpoint_dir.glob("**/rdd-*")}

    outer_table = scratch.materialize(core(spark), "outer")
    paths_before = list_scratch_paths()
    with pytest.raises(RuntimeError), scratch.releasing_scratch(spark):
        scratch.pin_partitions(scratch.materialize(outer_table.frame, "inner").frame)
        assert len(list_scratch_paths() - paths_before) == 2
        raise RuntimeError
    assert list_scratch_paths() == paths_before


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_paths_use_configured_checkpoint_dir():
    session = make_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    first, second = (scratch.new_scratch_path(session, "lags") for _ in range(2))
    assert first.startswith("hdfs:///shared/epipanel/lags-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_single_temp_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    assert scratch.get_checkpoint_dir(session) == scratch.get_checkpoint_dir(session)
    assert Path(scratch.get_checkpoint_dir(session)).is_dir()


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value long")


def test_keyed_table_upserts_by_key_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    assert not table.exists()
    table.replace(pairs(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(spark, ("a", 2), (None, 2)))
    table.upsert(pairs(spark, ("a", None), ("c", 3)))
    snapshot_df = table.read()
    assert table.superseded() == []

    table.upsert(pairs(spark, ("b", 4)))
    assert len(table.superseded()) == 4
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert collect_sorted_rows(reopened.read()) == [
        (None, 2),
        ("a", None),
        ("b", 4),
        ("c", 3),
    ]
    assert collect_sorted_rows(snapshot_df) == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("c", 3),
    ]


def test_large_keyed_table_prunes_buckets_on_read(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], bucket_by="key", rows_per_bucket=20
    )
    table.replace(pairs(spark, (None, 0), *[(str(n), n) for n in range(199)]))
    table.upsert(pairs(spark, ("7", -7)))

    reopened = KeyedTable(spark, str(tmp_path), ["key"], bucket_by="key")
    actual = dict(
        collect_sorted_rows(
            reopened.read(covering=pairs(spark, (None, 0), ("7", 0), ("8", 0)))
        )
    )
    assert (actual[None], actual["7"], actual["8"]) == (0, -7, 8) and len(actual) < 100
    assert collect_sorted_rows(reopened.read(covering=pairs(spark))) == [("7", -7)]
    assert reopened.read().count() == 200


def test_large_keyed_table_is_rewritten_only_after_enough_rows_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], None, "key", 50, compact_after=2)
    expected = {str(n): 0 for n in range(100)}
    table.replace(pairs(spark, *expected.items()))
    snapshots = {}
    for batch_id, (n_changed, n_full_writes) in enumerate(
        [(0, 1), (0, 1), (5, 1), (3, 1), (30, 2)], 1
    ):
        changes = {str(n): batch_id for n in range(n_changed)}
        table.upsert(pairs(spark, *changes.items()))
        snapshots[table.version()] = expected = expected | changes
        assert (
            dict(collect_sorted_rows(table.read(covering=pairs(spark, ("4", 0)))))["4"]
            == expected["4"]
        )
        assert len(list(tmp_path.glob("*-full-*"))) == n_full_writes
    assert {
        version: dict(collect_sorted_rows(table.read(as_of=version)))
        for version in snapshots
    } == snapshots


def test_keyed_table_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", 1)))
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "bigint(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    table.upsert(pairs(spark, ("a", 99)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.upsert(pairs(spark, ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_large_initial_upsert_is_bucketed(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], bucket_by=["key"], rows_per_bucket=100
    )
    assert (
        table.upsert(pairs(spark, *[(str(n), n) for n in range(1000)])).count() == 1000
    )
    bucket_rows = collect_sorted_rows(table.read(covering=pairs(spark, ("7", 0))))
    assert ("7", 7) in bucket_rows and len(bucket_rows) < 200


def test_directory_listing_is_refreshed_only_after_external_write(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (
        KeyedTable(spark, str(tmp_path), ["key"], compact_after=2) for _ in range(2)
    )
    table.replace(pairs(spark, ("a", 0)))
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "list_names")
        for batch_id in range(1, 4):
            table.upsert(pairs(spark, ("a", batch_id)))
        assert collect_sorted_rows(table.read()) == [("a", 3)]
    other_writer.upsert(pairs(spark, ("b", 1)))
    table.upsert(pairs(spark, ("c", 1)))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(other_writer.read())
        == [("a", 3), ("b", 1), ("c", 1)]
    )
