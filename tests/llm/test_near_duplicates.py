import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from epipanel.llm import queries, queries_sql
from epipanel.llm.components import connected_components
from epipanel.llm.minhash import (
    SimilarityConfig,
    compute_lsh_half_keys,
    build_shingle_sets,
    find_spanning_edges,
)
from epipanel.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lowercase_ascii,
    prose,
    with_ids,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def shingles(text):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, threshold_percent):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_lsh_half_key_collision_rate_matches_expected_probability():
    words = generate_words(200_000)
    config = SimilarityConfig()
    starts = [offset + shift for offset in range(0, 200_000, 200) for shift in (0, 10)]
    texts = [words[start : start + 94] for start in starts]
    keys = compute_lsh_half_keys(
        build_shingle_sets(pa.array(map(" ".join, texts)), 5), config
    )
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**config.half_hashes, abs=0.01)
    assert collisions.sum(axis=1).min() >= 2


def test_near_duplicate_cluster_yields_one_edge_per_duplicate():
    rng = random.Random(0)
    base_words = generate_words(400)
    shingle_sets = build_shingle_sets(
        pa.array([apply_random_edits(base_words, 1, rng) for _ in range(300)]), 5
    )
    assert (
        len(
            list(
                find_spanning_edges(
                    shingle_sets, np.arange(300), np.arange(300), SimilarityConfig()
                )
            )
        )
        == 299
    )


@pytest.mark.parametrize(("percent", "tile_texts"), [(85, 1024), (80, 48)])
def test_clusters_match_brute_force(spark, percent, tile_texts):
    rng = random.Random(percent)
    base_words = generate_words(150)
    chain_words = generate_words(900, seed=1)
    dense_cluster = [
        apply_random_edits(base_words, rng.randint(0, 5), rng) for _ in range(250)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)]
    shared_prefix = [
        f"{prose(120, seed=2)} {prose(8 + n % 30, seed=n)}" for n in range(100, 220)
    ]
    at_threshold = [" ".join(generate_words(n, seed=3)) for n in (104, 4 + percent)]
    below_threshold = [" ".join(generate_words(n, seed=4)) for n in (104, 3 + percent)]
    short_texts = [
        "a b c",
        "A  b\nC",
        "a b",
        "é",
        "É",
        "a b c d e",
        "x " * 5,
        "x " * 50,
    ]
    texts = (
        dense_cluster
        + chain
        + shared_prefix
        + at_threshold
        + below_threshold
        + short_texts
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)

    docs = documents(spark, texts).repartition(3)
    clusters_df = cluster_near_duplicates(
        docs, SimilarityConfig(percent / 100), tile_texts=tile_texts
    )
    assert collect_sorted_rows(clusters_df) == brute_force_near_duplicates(
        texts, percent
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(150_000)
    texts = [
        f"{prefix} {prose(n, seed)}"
        for n, seed in ((60_000, 1), (60_000, 2), (59_000, 2))
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (prose(100, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a + " more"),
        (5, b),
        (None, c),
        (None, d),
        (2, None),
    ]
    docs = with_ids(spark, [*rows, (3, None)]).withColumns(
        {"row": lit(1), "COPY": lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, a), (5, b), (None, c), (None, d), (2, None), (3, None)]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(with_ids(spark, expected))


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10**12), 900)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(250)]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, nodes[0])], "a long, b long"
    ).repartition(6)
    roots = find_connected_components(nodes, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert collect_sorted_rows(
        connected_components(edges_df, links_per_task=150)
    ) == sorted(expected)


def test_sample_report_matches_reference_sql(spark, sample_dir):
    report = queries.duplicate_classes(spark, str(sample_dir))
    assert_matches_sql(report, queries_sql.DUPLICATE_CLASSES, sample_dir)
