import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries
from epipanel.llm.mixing import (
    MixConfig,
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    compute_sampling_rates,
)
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import read_sample_table, split_words
from tests.support import collect_sorted_rows


def make_corpus_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )


def compute_source_targets(spark, sizes, config):
    docs = make_corpus_df(
        spark, [(0, source, "w " * size) for source, size in sizes.items()]
    )
    return dict(
        compute_sampling_rates(docs, config).select("source", "target").collect()
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights are 5, 2, 1, 5, 2 in code point order. "a" only hits its cap once "Z" and "é" are capped.
    sizes = {"Z": 10, "a": 150, "b": 440, "é": 0, None: 400}
    assert compute_source_targets(
        spark, sizes, MixConfig(round_robin_weights(5, 2, 1), 1.5, 2)
    ) == pytest.approx({"Z": 20, "a": 300, "b": 1180 / 3, "é": 0, None: 2360 / 3})


def test_oversized_budget_caps_every_weighted_source(spark):
    config = MixConfig(
        fixed_weights({"a": 1, None: 3, "b": -2}), epochs=50, max_repeats=2.5
    )
    sizes = {"a": 10, "b": 10, "c": 10, None: 300_000}
    assert compute_source_targets(spark, sizes, config) == {
        "a": 25,
        "b": 0,
        "c": 0,
        None: 750_000,
    }


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    docs = make_corpus_df(
        spark, [(n, "hot" if n % 4 else "rare", "two words") for n in range(8_000)]
    )
    config = MixConfig(fixed_weights({"hot": 1, "rare": 2}))
    plan = collect_sorted_rows(plan_mix(docs, config), "doc_id", "source", "copies")
    for source, rate in {"hot": 4 / 9, "rare": 8 / 3}.items():
        copy_counts = [n for _, name, n in plan if name == source]
        assert set(copy_counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(copy_counts) / len(copy_counts) == pytest.approx(rate, abs=0.03)

    output_counts = Counter(
        row.doc_id for row in mix_sources(docs.repartition(7), config).collect()
    )
    assert output_counts == {doc_id: n for doc_id, _, n in plan if n}
    assert (
        collect_sorted_rows(
            plan_mix(docs, replace(config, seed=1)), "doc_id", "source", "copies"
        )
        != plan
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, None, "a b"),
        (1, None, None),
        (2, "s", "a"),
        (2, "s", "a"),
        (3, "void", ""),
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {name: lit(9) for name in ("Copies", "row", "rate")}
    )
    two_epoch_config = MixConfig(fixed_weights({}, others=1), epochs=2, max_repeats=2)
    nonempty_sources_df = docs.filter("source IS DISTINCT FROM 'void'")
    assert collect_sorted_rows(
        mix_sources(docs, two_epoch_config)
    ) == collect_sorted_rows(nonempty_sources_df.union(nonempty_sources_df))
    assert collect_sorted_rows(plan_mix(docs, two_epoch_config), "row", "copies") == [
        (9, 0),
        *[(9, 2)] * 4,
    ]
    assert mix_sources(docs.limit(0), queries.TRAINING_MIX).isEmpty()


def test_sample_report_meets_source_targets(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_sample_table(sample_dir)}
    report = queries.source_mix(spark, str(sample_dir)).collect()
    assert all(row.size == len(split_words(docs[row.doc_id]["text"])) for row in report)
    assert all(row.taken <= 2 * row.size for row in report)

    target_by_source = {docs[row.doc_id]["source"]: row.target for row in report}
    assert sum(target_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in report)
    )
    for source, target in target_by_source.items():
        rows = [row for row in report if docs[row.doc_id]["source"] == source]
        max_stddev = math.hypot(*(row.size for row in rows)) / 2
        assert abs(sum(row.taken for row in rows) - target) <= 3 * max_stddev
