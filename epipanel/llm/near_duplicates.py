"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

1. Texts with identical shingle sets are deduplicated into one node, so exact copies add no work.
2. Pairs of half keys form the LSH bucket keys. Nodes that share a key are candidates.
3. Candidates are grouped so that every candidate pair shares at least one group. The pairs are
   never materialized.
4. Groups are split into tiles of bounded size, each yielding a spanning forest of verified edges.
5. In groups that were split, nodes outside the largest component are compared with every member
   that cannot be ruled out by shingle counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    length,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from epipanel.functions.columns import column, get_unique_column_name
from epipanel.llm.batches import annotate_with_kernel, to_numpy_mask, slice_text_batches
from epipanel.llm.components import connected_components
from epipanel.llm.minhash import (
    SimilarityConfig,
    compute_lsh_half_keys,
    build_shingle_sets,
    find_spanning_edges,
)
from epipanel.operators.joins import LookupTable, semi_join
from epipanel.operators.ordering import top_k_per_group
from epipanel.sources.scratch import materialize, releasing_scratch, new_scratch_path
from epipanel.sources.tables import write_table

TEXTS_PER_TILE = 1_024
# When sizing tiles, a long text counts as several texts of this many shingles.
_SHINGLES_PER_TEXT = 2_000
# First-pass tiles only need to connect a group, so they shrink by this factor for more parallelism.
_FIRST_PASS_CUT = 16
_TILES_PER_CORE = 4
# Buckets bounded by this size are shuffled by key; the rest are only aggregated, to avoid skew.
_SMALL_BUCKET_SIZE = 100
# Sets whose sizes differ by this fraction fall into different size bands.
_BAND_WIDTH = 0.01


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if that is the row's own id. Texts are compared in full, ignoring ASCII case.

    A text that is null or has no words matches nothing. Rows with duplicate ids are each clustered
    by their own text, and ``component_id`` is null only if the component has no non-null id. Other
    columns are ignored.
    """
    clusters = _assign_clusters(docs, similarity, id_column, text_column, tile_texts)
    return clusters.select(
        col("row.id").alias(id_column),
        "n_shingles",
        col("leader.id").alias("component_id"),
        col("row.id").eqNullSafe(col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all its columns."""
    clusters = _assign_clusters(
        docs, similarity, id_column, text_column, TEXTS_PER_TILE
    )
    key_col, is_leader_col, rank_col = (
        get_unique_column_name(docs, name) for name in ("row", "leads", "copy")
    )
    # Most rows are their cluster's leader and occur once, so only the rest need a lookup entry.
    row_counts = clusters.groupBy("row", F.expr("row = leader").alias("leads")).count()
    duplicates = (
        row_counts.filter("NOT leads OR count > 1")
        .drop("count")
        .toDF(key_col, is_leader_col)
    )
    lookup = LookupTable(duplicates, [key_col], n_repeated=count_if(is_leader_col))

    flagged = lookup.attach_to(
        docs.withColumn(key_col, _row_key(id_column, text_column))
    )
    deduplicated = flagged.filter(col(is_leader_col).isNull())
    if lookup.observed["n_repeated"]:
        deduplicated = deduplicated.union(
            top_k_per_group(
                flagged.filter(is_leader_col), [key_col], [lit(0)], 1, rank_col
            ).drop(rank_col)
        )
    return deduplicated.drop(key_col, is_leader_col)


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    tile_texts: int,
) -> DataFrame:
    """Return each ``row`` key with its ``n_shingles`` and ``leader``, the cluster's smallest key."""
    row_key = _row_key(id_column, text_column).alias("row")
    texts = docs.select(row_key, column(text_column).alias("text"))
    output_path = new_scratch_path(docs.sparkSession, "classes")
    with releasing_scratch(docs.sparkSession):
        signatures = materialize(
            _compute_signatures(texts, similarity), "signatures"
        ).frame
        nodes = materialize(_deduplicate_shingle_sets(signatures), "nodes").frame
        candidate_groups = materialize(
            _build_candidate_groups(_build_lsh_keys(nodes)), "circles"
        ).frame
        shingle_lookup = _build_shingle_lookup(
            texts, nodes.join(candidate_groups, "node", "left_semi"), similarity
        )
        roots = _find_verified_components(
            candidate_groups, shingle_lookup, similarity, tile_texts
        )

        nodes_with_root = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        leaders = nodes_with_root.groupBy("root").agg(
            F.min("row").alias("leader"), F.sum("n").alias("n")
        )
        nodes_with_leader = LookupTable(
            leaders.filter("n > 1").drop("n"), ["root"]
        ).attach_to(nodes_with_root)
        leader_lookup = LookupTable(
            nodes_with_leader.select("digest", "leader").dropna(), ["digest"]
        )
        leader = coalesce("leader", "row").alias("leader")
        clusters = leader_lookup.attach_to(signatures).select(
            "row", "n_shingles", leader
        )
        return write_table(clusters, output_path).frame


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to separate null or equal ids."""
    row_id = column(id_column)
    text_hash = xxhash64(column(text_column)).alias("text_hash")
    return struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), text_hash)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "halves": list(compute_lsh_half_keys(shingle_sets, similarity)),
        }

    schema = "n_shingles long, digest binary, halves array<long>"
    return annotate_with_kernel(
        texts, col("text"), compute_batch_signatures, schema
    ).drop("text")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with its first row, row count and weight (``bulk``)."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", ceil(col("n_shingles") / _SHINGLES_PER_TEXT).alias("bulk"))
        .agg(
            F.min("row").alias("row"),
            first("halves").alias("halves"),
            count("*").alias("n"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Build each node's bucket key for every LSH table where it could collide with another node.

    Keys that contain a unique half key cannot collide and are skipped, which eliminates most nodes.
    The count of the rarer half key bounds the bucket size and determines ``is_small``.
    ``appeal`` is a tie-free score that is highest for the most representative text in a group.
    """
    half_keys = nodes.select("node", "bulk", explode("halves").alias("half"))
    shared_half_keys = LookupTable(
        half_keys.groupBy("half").count().filter("count > 1"), ["half"]
    )
    tie_breaker = xxhash64("node") / 2.0**64
    return (
        shared_half_keys.attach_to(half_keys)
        .dropna()
        .groupBy("node", "bulk")
        .agg(
            sort_array(collect_list(struct("count", "half"))).alias("halves"),
            (F.sum("count") + tie_breaker).alias("appeal"),
        )
        .select("*", posexplode("halves").alias("place", "second"))
        .withColumn("first", explode(F.slice("halves", 1, col("place"))))
        .withColumn("key", xxhash64("first.half", "second.half"))
        .withColumn("is_small", col("first.count") <= _SMALL_BUCKET_SIZE)
        .select("node", "bulk", "appeal", "key", "is_small")
    )


def _build_candidate_groups(lsh_keys: DataFrame) -> DataFrame:
    """Group nodes by ``hub`` so that every LSH bucket is fully contained in one group.

    A bucket's pivot is its most representative node, and a pivot's hub is the highest-scoring pivot
    of its own buckets. This merges the hundreds of buckets of one cluster into roughly one group,
    so each shingle set is shuffled once.
    """
    bucket_stats = {
        "pivot": max_by("node", "appeal"),
        "best": F.max("appeal"),
        "n": count("*"),
    }
    agg_exprs = [expr.alias(name) for name, expr in bucket_stats.items()]
    large_buckets = LookupTable(
        lsh_keys.filter("NOT is_small").groupBy("key").agg(*agg_exprs), ["key"]
    )
    # Large buckets are already aggregated, so partition their rows by node to avoid skew.
    bucket_window = Window.partitionBy(
        when(col("is_small"), col("key")).otherwise(col("node"))
    )
    keys_with_stats = large_buckets.attach_to(lsh_keys).withColumns(
        {
            name: coalesce(name, expr.over(bucket_window))
            for name, expr in bucket_stats.items()
        }
    )
    pivots = (
        keys_with_stats.filter("n > 1")
        .select("node", "bulk", "pivot", "best")
        .distinct()
    )

    pivot_edges = materialize(pivots, "stars").frame
    hubs = pivot_edges.groupBy("node").agg(max_by("pivot", "best")).toDF("pivot", "hub")
    return (
        LookupTable(hubs, ["pivot"])
        .attach_to(pivot_edges)
        .select("hub", "node", "bulk")
        .distinct()
    )


def _build_shingle_lookup(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Recompute the full shingle sets of ``nodes``, which is cheaper than storing every set."""

    def compute_serialized_shingles(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        return {"shingles": [shingles.tobytes() for shingles in shingle_sets]}

    matched_texts = (
        LookupTable(nodes.select("row", "node"), ["row"])
        .attach_to(texts)
        .dropna(subset="node")
    )
    distinct_texts = matched_texts.select("node", "text").distinct()
    serialized = annotate_with_kernel(
        distinct_texts, col("text"), compute_serialized_shingles, "shingles binary"
    )
    return LookupTable(serialized.drop("text"), ["node"])


def _find_verified_components(
    candidate_groups: DataFrame,
    shingle_lookup: LookupTable,
    similarity: SimilarityConfig,
    tile_texts: int,
) -> DataFrame:
    n_tiles = ceil(F.sum("bulk") * _FIRST_PASS_CUT / tile_texts).alias("n_tiles")
    split_groups = candidate_groups.groupBy("hub").agg(n_tiles).filter("n_tiles > 1")
    tile_counts = LookupTable(split_groups, ["hub"], n_crowds=count("*"))
    members = tile_counts.attach_to(candidate_groups).fillna(1, "n_tiles")

    # Replicate the hub to every tile of its group so that components can connect across tiles.
    tiles = members.select(
        struct("hub", _hash_bucket(col("n_tiles"))).alias("tile"),
        explode(array("node", "hub")).alias("node"),
    ).distinct()
    first_pass_tiles = tiles.withColumns({"root": col("node"), "is_probe": lit(True)})
    roots = connected_components(
        _find_edges_in_tiles(shingle_lookup.attach_to(first_pass_tiles), similarity)
    )
    if not tile_counts.observed["n_crowds"]:
        return roots

    split_members = members.filter("n_tiles > 1")
    member_shingles = materialize(
        semi_join(shingle_lookup.table, split_members, ["node"]), "sets"
    ).frame
    candidates = split_members.join(
        _assign_size_bands(member_shingles, similarity.threshold), "node"
    )
    candidates_with_root = candidates.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    second_pass_tiles = _build_comparison_tiles(
        materialize(candidates_with_root, "crowds").frame, tile_texts
    ).join(member_shingles, "node")
    missed_edges = materialize(
        _find_edges_in_tiles(second_pass_tiles, similarity), "links"
    )
    return (
        connected_components(roots.union(missed_edges.frame))
        if missed_edges.n_rows
        else roots
    )


def _assign_size_bands(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each node a size ``band`` and the ``partner_bands`` its near duplicates can fall in.

    A shingle unique to one set is in no intersection, which bounds the size of a matching set.
    Nodes with no feasible match size are dropped. In linear time, this prunes large groups of
    dissimilar texts that share a passage, and most edited copies just below the threshold.
    """
    unique_counts = (
        shingle_sets.mapInArrow(
            _count_nodes_per_shingle, "shingle long, n long, node long"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("node").alias("node"))
        .filter("n = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    set_sizes = shingle_sets.select(
        "node", (length("shingles") / 8).alias("size")
    ).join(unique_counts, "node", "left")
    size = col("size")
    n_shared = col("size") - zeroifnull("n_own")
    min_size = ceil(F.round(size * threshold, 6))
    max_size = floor(F.round(n_shared / threshold + n_shared - size, 6))

    def to_band(n_shingles: Column) -> Column:
        return floor(log(n_shingles) / _BAND_WIDTH)

    partner_bands = sequence(to_band(min_size), to_band(max_size)).alias(
        "partner_bands"
    )
    return set_sizes.filter(min_size <= max_size).select(
        "node", to_band(size).alias("band"), partner_bands
    )


def _count_nodes_per_shingle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle of a batch slice with its node count and one of those nodes."""
    for batch in batches:
        for rows in slice_text_batches(batch["shingles"]):
            shingle_sets = _deserialize_shingle_sets(batch["shingles"][rows])
            nodes = np.repeat(
                batch["node"][rows].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            shingles, first_indices, counts = np.unique(
                np.hstack(shingle_sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "n": counts,
                    "node": nodes[first_indices],
                }
            )


def _build_comparison_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Build tiles pairing nodes outside a group's largest component with size-compatible members.

    Each pair of size bands in a group gets a grid, with probes hashed to rows and targets hashed to
    columns. Large tiles replicate the fewest sets, so tiles shrink only to keep all cores busy.
    """
    component_sizes = members.groupBy("hub", "root").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by("root", "count").alias("main_root")
    )
    exploded_members = members.withColumn("other", explode("partner_bands")).drop(
        "partner_bands"
    )
    probe_members = (
        LookupTable(largest_components, ["hub"])
        .attach_to(exploded_members)
        .filter("root != main_root")
    )
    grid_keys = ["hub", "probe_band", "target_band"]
    node_cols = ["node", "root", "bulk"]
    probes = probe_members.select("hub", "band", "other", *node_cols, lit(True))
    targets = exploded_members.select("hub", "other", "band", *node_cols, lit(False))
    probes_and_targets = probes.union(targets).toDF(*grid_keys, *node_cols, "is_probe")

    height, width = (
        F.sum(when(col("is_probe") == x, col("bulk"))) for x in (True, False)
    )
    grid_sizes = (
        probes_and_targets.groupBy(*grid_keys)
        .agg(height.alias("height"), width.alias("width"))
        .dropna()
    )
    grid_lookup = LookupTable(
        grid_sizes, grid_keys, area=F.sum(col("height").cast("double") * col("width"))
    )
    n_tasks = _TILES_PER_CORE * members.sparkSession.sparkContext.defaultParallelism
    tile_size = math.sqrt((grid_lookup.observed["area"] or 0) / n_tasks)
    tile_size = min(max(tile_size, tile_texts / _FIRST_PASS_CUT), tile_texts)

    def explode_tile_indices(dimension: str, is_partitioned: Column) -> Column:
        n_tiles = ceil(col(dimension) / tile_size)
        all_indices = sequence(lit(0), n_tiles - 1)
        return explode(
            when(is_partitioned, array(_hash_bucket(n_tiles))).otherwise(all_indices)
        )

    return (
        grid_lookup.attach_to(probes_and_targets)
        .dropna()
        .withColumn("y", explode_tile_indices("height", col("is_probe")))
        .withColumn("x", explode_tile_indices("width", ~col("is_probe")))
        .withColumn("tile", struct(*grid_keys, "y", "x"))
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("hub", "node"), n_buckets)


def _find_edges_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        probes = np.flatnonzero(to_numpy_mask(tile["is_probe"]))
        roots = tile["root"].to_numpy()
        edges = find_spanning_edges(
            _deserialize_shingle_sets(tile["shingles"]), roots, probes, similarity
        )
        endpoints = roots[np.array(list(edges), np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "partner": endpoints[:, 1]})

    projected = tiles.select("tile", "root", "is_probe", "shingles")
    return projected.groupBy("tile").applyInArrow(
        find_tile_edges, "node long, partner long"
    )


def _deserialize_shingle_sets(serialized: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in serialized.to_pylist()]
