import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from epipanel.llm import neighbours, queries
from epipanel.llm.neighbour_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    rescale_vectors,
)
from epipanel.llm.neighbours import build_index, open_index, compute_recall
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import read_sample_table
from tests.support import assert_same_rows, collect_sorted_rows


def embeddings(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(vectors: dict, query_ids, k):
    results = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        top_k = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize("spread", ["even", "clusters", "lengths", "crowd"])
def test_graph_search_finds_largest_inner_products(spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 32))
    if spread == "clusters":
        vectors = vectors[rng.integers(20, size=1500)] + 0.1 * vectors
    if spread == "lengths":
        vectors *= rng.lognormal(0, 1, (1500, 1))
    if spread == "crowd":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    beams, _ = build_graph(vectors, GraphSettings()).search(
        rescale_vectors(vectors[:100], axis=1), 64
    )
    assert all(len(set(beam)) == len(beam) for beam in beams)
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(true_ids, beam).mean()
                for true_ids, beam in zip(ground_truth, beams)
            ]
        )
        >= 0.95
    )


def test_relaxed_pruning_keeps_more_edges():
    vectors = np.random.default_rng(0).normal(size=(500, 4))
    strict_edges, relaxed_edges = (
        build_graph(vectors, GraphSettings(alpha=alpha)).edges for alpha in (1.0, 1.2)
    )
    assert (strict_edges != NO_NODE).mean() < (relaxed_edges != NO_NODE).mean() < 0.75


def test_search_across_shards_and_query_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 20)
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(2000, 24)).tolist()))
    vectors |= dict.fromkeys(range(0, 2000, 3), vectors[0])
    embeddings_df = embeddings(spark, vectors.items())
    build_index(embeddings_df, str(tmp_path / "index"), rows_per_shard=700)

    index = open_index(spark, str(tmp_path / "index"))
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.n_shards == 3
    assert collect_sorted_rows(index.nodes.select(explode("ids"))) == [
        (n,) for n in range(2000)
    ]
    exact_df = index.search_exactly(query_df, 10)
    approx_df = index.search(query_df, 10)
    assert_same_rows(exact_df, brute_force_knn(vectors, range(0, 2000, 50), 10))
    assert compute_recall(approx_df, exact_df) >= 0.95
    assert compute_recall(approx_df.filter("rank <= 5"), exact_df) <= 0.5


def test_handles_edge_case_inputs(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        4: [-1e60, 1.0],
        5: [1.0, 2.0, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_vectors.items(), *enumerate(invalid_vectors, start=6)]
    rows += [(None, [9.0, 9.0]), (1, [1.0, 0.0]), (3, [0.5, 9.0])]
    conflicting_columns = {name: lit("x") for name in ("id", "shard", "score")}
    df = embeddings(spark, rows).withColumns(conflicting_columns)
    assert_same_rows(
        build_index(df).search(df, 20),
        brute_force_knn(valid_vectors, valid_vectors, 20),
    )
    assert build_index(df.limit(0)).search(df, 3).isEmpty()
    assert build_index(df).search(df.limit(0), 3).isEmpty()


def test_sample_report_has_high_recall_and_correct_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(sample_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, str(sample_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    scores = [
        np.dot(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(scores, abs=1e-14)
