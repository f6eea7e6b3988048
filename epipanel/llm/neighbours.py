"""Approximate nearest neighbours by inner product, using beam search on a pruned graph per shard."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epipanel.functions.columns import column
from epipanel.llm.batches import to_numpy_mask
from epipanel.llm.neighbour_graph import (
    NO_NODE,
    Graph,
    GraphSettings,
    build_graph,
    split_into_batches,
    rescale_vectors,
)
from epipanel.llm.ragged import sizes_to_parent_indices, get_list_lengths, to_list_array
from epipanel.operators.ordering import top_k_per_group
from epipanel.sources.scratch import materialize, new_scratch_path
from epipanel.sources.tables import read_parquet, write_table

ROWS_PER_SHARD = 8_192
QUERIES_PER_TASK = 16_384
SEARCH_BEAM = 96

_NODES = """
    shard int, node int, ids array<long>, vector array<double>, edges array<int>, is_entry boolean
"""
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})

# Takes a shard's graph, its original vectors and a query batch; returns candidate nodes per query.
_CandidateGenerator = Callable[[Graph, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """A persisted table of graph nodes, one per distinct vector in a shard, with all its ids.

    Both index and query rows are dropped if the id is null, or the vector is null, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically largest
    vector. Only vectors of the same dimension are compared. Other columns are ignored.
    """

    nodes: DataFrame
    n_shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = SEARCH_BEAM,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the
        original vectors in double precision. Ties go to the smaller id. A wider ``beam`` improves
        recall but takes longer. A query with no candidates produces no rows.
        """

        def beam_search(
            graph: Graph, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return graph.search(
                rescale_vectors(query_vectors, axis=1), max(beam, 2 * k)
            )[0]

        return self._nearest(
            _select_valid_vectors(queries, id_column, vector_column), k, beam_search
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Run a brute-force version of ``search``, as ground truth for ``compute_recall``."""

        def brute_force_search(
            _: Graph, vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[
                :, : 2 * k
            ]

        return self._nearest(
            _select_valid_vectors(queries, id_column, vector_column),
            k,
            brute_force_search,
        )

    def _nearest(
        self, queries: DataFrame, k: int, generate_candidates: _CandidateGenerator
    ) -> DataFrame:
        """Search every shard with every query block, then merge the hits into a global top ``k``."""
        materialized = materialize(queries, "queries")
        n_blocks = max(math.ceil(materialized.n_rows / QUERIES_PER_TASK), 1)
        replicated_queries = materialized.frame.withColumns(
            {
                "shard": _explode_partition_ids(self.n_shards),
                "block": _hash_partition_id(n_blocks),
            }
        )
        replicated_nodes = self.nodes.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )

        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, generate_candidates)

        sides = (
            side.withColumn("length", size("vector"))
            for side in (replicated_nodes, replicated_queries)
        )
        shards, blocks = (side.groupBy("shard", "block", "length") for side in sides)
        hits = shards.cogroup(blocks).applyInArrow(
            search_cogroup, from_arrow_schema(_HITS)
        )
        ranked = top_k_per_group(
            hits, ["query_id"], [desc("score"), col("vec_id")], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    settings: GraphSettings = GraphSettings(),
    rows_per_shard: int = ROWS_PER_SHARD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid rows and write the graphs to ``path``, by default in shared scratch storage.

    Rows are hash-partitioned by id, so shards stay balanced even if vectors cluster or repeat.
    """
    n_shards = max(math.ceil(vectors.count() / rows_per_shard), 1)
    group_keys = {"shard": _hash_partition_id(n_shards), "length": size("vector")}
    keyed_vectors = _select_valid_vectors(
        vectors, id_column, vector_column
    ).withColumns(group_keys)
    # Force one task per shard: a shard is only a few megabytes but takes seconds to build.
    shards = keyed_vectors.repartitionById(n_shards, "shard").groupBy(*group_keys)

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard_graph(rows, settings)

    path = path or new_scratch_path(vectors.sparkSession, "index")
    return VectorIndex(
        write_table(shards.applyInArrow(build_shard, _NODES), path).frame, n_shards
    )


def open_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load the index that ``build_index`` wrote to ``path``."""
    nodes = read_parquet(spark, path)
    return VectorIndex(nodes, (nodes.agg(F.max("shard")).first()[0] or 0) + 1)


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``; 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        found.select(*join_keys, "rank"), join_keys, "left"
    )
    n_found, n_exact = joined.agg(count("rank"), count("*")).first()
    return n_found / n_exact if n_exact else 1.0


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    row_id = column(id_column).cast("long")
    vector = column(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid_rows = rows.where(
        row_id.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_rows.groupBy(row_id.alias("id")).agg(F.max(vector).alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _build_shard_graph(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's node table, numbering nodes in order of their smallest id."""
    rows = rows.sort_by("id")
    vectors = _lists_to_matrix(rows["vector"])
    _, first_indices, inverse_indices = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    first_indices, row_to_node = np.unique_inverse(first_indices[inverse_indices])
    ids = rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    graph = build_graph(vectors[first_indices], settings)
    nodes = np.arange(len(first_indices), dtype=np.int32)
    return pa.table(
        {
            "shard": rows["shard"].take(first_indices),
            "node": nodes,
            "ids": to_list_array(ids, np.bincount(row_to_node)),
            "vector": _matrix_to_lists(vectors[first_indices]),
            "edges": _matrix_to_lists(graph.edges),
            "is_entry": nodes == graph.entry,
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    """Return a superset of the top ``k`` hits found in ``shard`` for each query in ``block``."""
    if not (len(shard) and len(block)):
        return _HITS.empty_table()
    shard = shard.sort_by("node")
    vectors = _lists_to_matrix(shard["vector"])
    queries = _lists_to_matrix(block["vector"])
    graph = Graph(
        rescale_vectors(vectors),
        _lists_to_matrix(shard["edges"]),
        to_numpy_mask(shard["is_entry"]).argmax(),
    )
    # Keep k + 1 results throughout, since one of them may be the query's own row.
    ids = pc.list_slice(shard["ids"].combine_chunks(), 0, k + 1)

    hits = []
    for query_indices in split_into_batches(np.arange(len(block))):
        nodes = generate_candidates(graph, vectors, queries[query_indices])
        scores = np.stack(
            [
                (vectors[x] * query).sum(1)
                for x, query in zip(nodes, queries[query_indices])
            ]
        )
        ranks = np.lexsort((nodes, -scores, nodes == NO_NODE)).argsort(axis=1)
        rows, cols = np.nonzero((ranks <= k) & (nodes != NO_NODE))
        hit_ids = ids.take(nodes[rows, cols])
        parent_indices = sizes_to_parent_indices(get_list_lengths(hit_ids))
        query_ids = block["id"].take(query_indices[rows[parent_indices]])
        hits.append(
            pa.table(
                [query_ids, hit_ids.flatten(), scores[rows, cols][parent_indices]],
                _HITS.names,
            )
        )
    return pa.concat_tables(hits).filter(pc.field("query_id") != pc.field("vec_id"))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
