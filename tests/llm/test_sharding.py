import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import format_string, lit

from epipanel.llm import queries
from epipanel.llm.sharding import (
    jump_hash,
    assign_shards,
    find_rows_to_reshard,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_table, with_ids
from tests.support import collect_sorted_rows, session_settings


def jump_consistent_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(n_shards):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(rng.getrandbits(63) for _ in range(300))]
    assert jump_hash(np.array(keys), n_shards).tolist() == [
        jump_consistent_hash(key, n_shards) for key in keys
    ]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    docs = spark.range(20_000).select(format_string("page-%d", "id").alias("url"))
    moved_counts = collect_sorted_rows(
        find_rows_to_reshard(docs, 8, 10, "url").groupBy("new_shard").count()
    )
    assert [shard for shard, _ in moved_counts] == [8, 9]
    assert [n for _, n in moved_counts] == pytest.approx([2000, 2000], rel=0.08)


def test_slots_are_contiguous_with_hot_key_and_conflicting_columns(spark):
    rows = [
        *((n, "a") for n in range(600)),
        *[(7, "hot")] * 300,
        (None, None),
        (None, ""),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("Shard", "slot", "origin", "first_slot")
    }
    docs = with_ids(spark, rows).withColumns(conflicting_columns).repartition(5)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "origin",
        "first_slot",
        "shard",
        "slot",
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert all(
        shard == jump_consistent_hash(key or 0, 3)
        for key, shard in collect_sorted_rows(sharded_df, "doc_id", "shard")
    )
    assert_contiguous_slots(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs = documents(spark, [])
    assert assign_shards(docs, 4).isEmpty()
    with pytest.raises(ValueError, match="0 shards"):
        compute_shard_id(docs, 0)


def test_write_shards_partitions_rows_by_shard(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 5
    write_shards(documents(spark, texts), str(tmp_path / "out"), 3)
    for shard in range(3):
        shard_df = spark.read.parquet(str(tmp_path / "out" / f"shard={shard}"))
        assert collect_sorted_rows(shard_df) == [
            row for row in enumerate(texts) if jump_consistent_hash(row[0], 3) == shard
        ]


def test_sample_report_matches_reference_shard_assignments(spark, sample_dir):
    report = queries.document_shards(spark, str(sample_dir))
    utf8_by_doc_id = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_sample_table(sample_dir)
    }
    assert collect_sorted_rows(report.drop("slot")) == [
        (
            key,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            jump_consistent_hash(key, 16),
            jump_consistent_hash(key, 17),
        )
        for key, text in sorted(utf8_by_doc_id.items())
    ]
    assert_contiguous_slots(report)
