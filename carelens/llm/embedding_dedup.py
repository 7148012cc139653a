"""Cluster near-duplicate vectors with multi-pass sorted random-projection LSH (Charikar, 2002).

Each pass sorts a label's vectors by a key of 63 random-hyperplane bits, which tends to make similar
vectors adjacent, and compares every vector with a bounded window of its successors. Verified pairs
from all passes are merged into connected components. A window cannot cover every edge of a large
cluster, so edges are then counted exactly within each component, in tiles that emit counts rather
than pairs. Identical vectors are processed once. Vectors in a large cluster's *core*, within half
the threshold angle of its centroid, are known to match each other and are not compared.

A similar pair is expected to share a key *prefix*, or bucket, in some pass. In an *oversized*
bucket, with more vectors than a window spans, all pairs not yet in the same component are verified
in tiles. This preserves recall in dense regions, at a cost quadratic in the bucket size.

The passes sort *sketches* of a few hundred hyperplane bits instead of the vectors. A vector is
fetched only if it is in an oversized bucket or its window contains a similar sketch, so most are
read but never shuffled per pass.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    max_by,
    shiftright,
    size,
    spark_partition_id,
)

from carelens.llm import batches
from carelens.llm.batches import Columns
from carelens.llm.relational import (
    lookup_join,
    deduplicate_by_id,
    stored,
    with_prefix_sum,
)
from carelens.operators.components import connected_components
from carelens.operators.skew import salted_join

KEY_BITS = 63
MIN_PASSES = 8

# Number of LSH keys in a sketch, taken from the first passes.
SKETCH_KEYS = 4

# Work unit sizes: windows per run of a sorted pass, and vectors per side of a comparison tile.
WINDOWS_PER_RUN = 16
TILE_VECTORS = 1024

# Safety margin on the core's cosine cutoff, well above any floating-point rounding error.
_CORE_MARGIN = 1e-9

_SPACE_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = ["pass", *_SPACE_KEYS, "prefix"]


def passes_needed(
    num_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to meet `miss_rate` for an isolated pair at the threshold.

    The pair must share a prefix long enough that uniformly distributed vectors would fill at most
    half a window per bucket, which confines oversized buckets to dense regions.
    """
    bits = math.ceil(math.log2(max(2 * num_vectors / window, 2)))
    pass_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
    return max(
        math.ceil(math.log(miss_rate, max(pass_miss_rate, miss_rate))), MIN_PASSES
    )


def prefix_bits(num_passes: int, threshold: float, miss_rate: float) -> int:
    """Return the maximum prefix length that meets `miss_rate` for a pair at the threshold."""
    match_prob = 1 - math.acos(threshold) / math.pi
    return max(
        bits
        for bits in range(KEY_BITS + 1)
        if (1 - match_prob**bits) ** num_passes <= miss_rate
    )


def sketch_radius(threshold: float, miss_rate: float) -> int:
    """Return the smallest sketch Hamming radius that meets `miss_rate` for a pair at the threshold."""
    bits = SKETCH_KEYS * KEY_BITS
    flip_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits + 1)
    ]
    return next(
        radius for radius in range(bits + 1) if sum(pmf[radius + 1 :]) <= miss_rate
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 128,
    miss_rate: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links`, `component_id` (its cluster's lowest id) and `kept`.

    Vectors with the same `label` and dimension are linked if their double-precision cosine
    similarity meets the threshold. There are no false positives, and every link within a component
    is counted. The number of passes grows with the logarithm of the largest label's size, and
    oversized buckets are compared exhaustively, so `miss_rate` holds for any size or distribution.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Rows with a null `vec_id` are dropped and the rest are deduplicated
    by id. Identical vectors are linked, other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError("the threshold, miss rate or window is out of range")
    deduped = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"), "vec_id"
    )
    max_label_size = (
        deduped.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    num_passes = passes_needed(max_label_size, threshold, window, miss_rate)
    hashed = stored(_with_lsh_keys(deduped, num_passes, seed), "projections")
    distinct = hashed.groupBy(*_SPACE_KEYS, "digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    nodes = stored(distinct, "distinct-vectors")

    # Range boundaries are sampled, so materialize to give every read the same partitions.
    candidates = stored(
        _filter_by_sketch(nodes, sketch_radius(threshold, miss_rate**2), window),
        "passes",
    )
    buckets = _oversized_buckets(
        nodes, prefix_bits(num_passes, threshold, miss_rate), window
    )
    required_nodes = candidates.select("node", "copies").union(
        buckets.select("node", "copies")
    )
    required_nodes = stored(required_nodes.distinct(), "wanted-vectors")
    fetched = lookup_join(
        deduped.selectExpr("vec_id AS node", "embedding"), required_nodes, ["node"]
    )
    vectors = stored(fetched, "vectors")
    ranks = with_prefix_sum(
        candidates, ["pass", *_SPACE_KEYS], ["key", "node"], lit(1), "rank"
    )
    edges = _window_edges(vectors, ranks, threshold, window)
    components = _merge_bucket_components(
        vectors, buckets, connected_components(edges), threshold
    )
    edge_counts = _count_edges(vectors, components, threshold)
    node_stats = (
        nodes.drop("keys")
        .join(edge_counts, "node", "left")
        .selectExpr(
            *(*_SPACE_KEYS, "digest"),
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(component_id, node) AS component_id",
        )
        .filter("n_links > 0")
    )
    clustered = lookup_join(
        hashed, stored(node_stats, "vector-groups"), [*_SPACE_KEYS, "digest"]
    )
    return (
        deduped.select("vec_id")
        .join(clustered, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _with_lsh_keys(df: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return each valid vector's id, label, dimensions, content `digest` and per-pass LSH `keys`."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        keys = np.zeros((len(batch), num_passes), np.int64)
        lengths = batch["dimensions"].to_numpy()
        for length in np.unique(lengths):
            vectors = _unit_vectors(batch["embedding"].filter(lengths == length))
            for pass_index in range(num_passes):
                planes = np.random.default_rng([seed, pass_index]).normal(
                    size=(length, KEY_BITS)
                )
                bits = vectors @ planes > 0
                keys[lengths == length, pass_index] = bits @ (1 << np.arange(KEY_BITS))
        embeddings = batch["embedding"].to_numpy(zero_copy_only=False)
        batch = batch.append_column(
            "digest", pa.array(map(xxhash.xxh3_128_digest, embeddings))
        )
        return batch.append_column(
            "keys", pa.FixedSizeListArray.from_arrays(keys.ravel(), num_passes)
        )

    finite_sql = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    valid = df.filter(
        f"label IS NOT NULL AND {finite_sql} AND exists(embedding, x -> x != 0)"
    )
    valid = valid.withColumn("dimensions", size("embedding"))
    schema = (
        f"{valid.drop('embedding').schema.toDDL()}, digest binary, keys array<long>"
    )
    return batches.map_batches(
        valid, lambda partition: map(hash_batch, partition), schema
    )


def _filter_by_sketch(nodes: DataFrame, radius: int, window: int) -> DataFrame:
    """Keep the nodes with a similar sketch in their window of each sorted `pass`.

    Dropping the rest only moves the remaining nodes closer together. Nodes whose window crosses a
    batch boundary are always kept. The `stretch` column holds the range partition id.
    """

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        sketches = (
            batch["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_KEYS)
        )
        keys = np.ascontiguousarray(sketches.T)
        keep_mask = np.ones(len(batch), bool)
        keep_mask[window:-window] = False
        for offset in range(1, window + 1):
            is_close = (
                np.bitwise_count(keys[:, offset:] ^ keys[:, :-offset]).sum(axis=0)
                <= radius
            )
            keep_mask[offset:] |= is_close
            keep_mask[:-offset] |= is_close
        return batch.filter(keep_mask)

    sketch_sql = f"slice(keys, 1, {SKETCH_KEYS}) AS sketch"
    entries = nodes.selectExpr(
        *_SPACE_KEYS, "node", "copies", sketch_sql, "posexplode(keys) AS (pass, key)"
    )
    sort_keys = ["pass", *_SPACE_KEYS, "key", "node"]
    ordered = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = entries.drop("sketch").schema.toDDL()
    filtered = batches.map_batches(
        ordered, lambda partition: map(filter_batch, partition), schema
    )
    return filtered.withColumn("stretch", spark_partition_id())


def _window_edges(
    nodes: DataFrame, ranks: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return spanning edges for the clusters found by sliding-window comparison in all passes."""

    def find_run_edges(run: pa.Table) -> Columns:
        run = run.sort_by("rank")
        vectors = _unit_vectors(run["embedding"])
        ids = run["node"].to_numpy()
        pairs = []
        for start in range(0, len(run), window):
            cosines = (
                vectors[start : start + window] @ vectors[start : start + 2 * window].T
            )
            pairs.append(
                start + np.argwhere(np.tril(np.triu(cosines >= threshold, 1), window))
            )
        return batches.spanning_edges(*ids[np.concatenate(pairs).T])

    # Each run overlaps the next by one window, so that no window is truncated.
    run_length = WINDOWS_PER_RUN * window
    runs_sql = f"sequence(greatest(rank - {window}, 0) DIV {run_length}, rank DIV {run_length})"
    assignments = ranks.selectExpr(
        "pass", *_SPACE_KEYS, "node", "rank", f"explode({runs_sql}) AS run"
    )
    run_vectors = assignments.join(nodes.select("node", "embedding"), "node")
    return batches.map_groups(
        run_vectors, ["pass", *_SPACE_KEYS, "run"], find_run_edges, "a long, b long"
    )


def _oversized_buckets(nodes: DataFrame, bits: int, window: int) -> DataFrame:
    """Return the nodes in each `pass` whose `prefix` bucket has more than `window` nodes."""
    entries = nodes.selectExpr(
        *_SPACE_KEYS, "node", "copies", "posexplode(keys) AS (pass, key)"
    )
    entries = entries.withColumn("prefix", shiftright("key", KEY_BITS - bits)).drop(
        "key"
    )
    oversized = (
        entries.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > window)
        .drop("count")
    )
    return lookup_join(entries, stored(oversized, "crowds"), _BUCKET_KEYS)


def _merge_bucket_components(
    nodes: DataFrame, buckets: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Merge the components that are connected by edges within oversized buckets.

    A bucket's majority component is treated as its core, since edges inside it merge nothing.
    """

    def find_tile_edges(tile: pa.Table) -> Columns:
        low, high, is_close = _close_pairs(tile, threshold)
        ids = tile["component"].to_numpy()
        a, b = np.nonzero(is_close & (ids[low, None] != ids[high]))
        return batches.spanning_edges(ids[low][a], ids[high][b])

    if buckets.isEmpty():
        return components
    members = buckets.join(components, "node", "left").selectExpr(
        *_BUCKET_KEYS, "node", "nvl(component, node) AS component"
    )
    component_sizes = members.groupBy(*_BUCKET_KEYS, "component").agg(
        count("*").alias("size")
    )
    core_size_sql = "IF(2 * max(size) > sum(size), max(size), 0)"
    bucket_sizes = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        expr(f"ceil((sum(size) - {core_size_sql}) / {TILE_VECTORS}) AS rim_slices"),
        expr(f"ceil({core_size_sql} / {TILE_VECTORS}) AS core_slices"),
        max_by("component", "size").alias("largest"),
    )
    unmerged_buckets = stored(bucket_sizes.filter("rim_slices > 0"), "crowd-sizes")
    if unmerged_buckets.isEmpty():
        return components
    with_sizes = (
        lookup_join(members, unmerged_buckets, _BUCKET_KEYS)
        .withColumn("in_core", expr("core_slices > 0 AND component = largest"))
        .join(nodes.select("node", "embedding"), "node")
    )
    tiles = _assign_tiles(with_sizes, *_BUCKET_KEYS, "component", "embedding")
    tile_edges = batches.map_groups(
        tiles, [*_BUCKET_KEYS, "low", "high"], find_tile_edges, "a long, b long"
    )
    edges = stored(tile_edges, "crowd-links")
    if edges.isEmpty():
        return components
    return connected_components(edges.union(components.select("node", "component")))


def _count_edges(
    nodes: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked `node`'s `component_id` and degree (`links`), excluding its own copies."""

    def count_tile_edges(tile: pa.Table) -> Columns:
        low, high, is_close = _close_pairs(tile, threshold)
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        degrees[low] += is_close @ copies[high]
        degrees[high] += copies[low] @ is_close
        return tile.append_column("links", [degrees])

    members = stored(_with_cores(nodes, components, threshold), "cores")
    sizes = members.groupBy("component_id").agg(
        ceil(count_if(~col("in_core")) / TILE_VECTORS).alias("rim_slices"),
        ceil(count_if("in_core") / TILE_VECTORS).alias("core_slices"),
        expr("sum(IF(in_core, copies, 0)) AS core_copies"),
    )
    with_sizes = lookup_join(members, stored(sizes, "core-sizes"), ["component_id"])
    tiles = _assign_tiles(with_sizes, "node", "copies", "embedding", "component_id")
    tile_counts = batches.map_groups(
        tiles,
        ["component_id", "low", "high"],
        count_tile_edges,
        "node long, component_id long, links long",
    )
    core_counts = with_sizes.filter("in_core").selectExpr(
        "node", "component_id", "core_copies - copies"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node", "component_id")
        .agg(F.sum("links").alias("links"))
    )


def _with_cores(nodes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Return the linked nodes with their `component_id` and an `in_core` flag.

    By the triangle inequality, two vectors within half the threshold angle of any third vector
    match each other, so the centroid can be estimated from one slice. Single-slice components need
    no core.
    """

    def compute_centroid(table: pa.Table) -> Columns:
        total = _unit_vectors(table["embedding"]).sum(axis=0)
        centroid = total / (np.linalg.norm(total) or 1)
        return {"component_id": table["component_id"][:1], "middle": [centroid]}

    def flag_core(table: pa.Table) -> Columns:
        cosines = _unit_vectors(table["embedding"]) @ table["middle"][0].as_py()
        in_core = cosines >= math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
        return table.append_column("in_core", [in_core])

    sizes = components.groupBy("component").agg(
        F.min("node").alias("component_id"),
        ceil(count("*") / TILE_VECTORS).alias("slices"),
    )
    with_sizes = lookup_join(
        components, stored(sizes, "component-sizes"), ["component"]
    )
    small = with_sizes.filter("slices = 1").join(nodes, "node")
    small = small.selectExpr(
        "node", "copies", "embedding", "component_id", "false AS in_core"
    )
    large = with_sizes.filter("slices > 1").join(nodes, "node")
    large = large.selectExpr("*", "pmod(xxhash64(node), slices) AS slice")
    sample_slices = large.filter("slice = pmod(xxhash64(component_id), slices)")
    centroids = batches.map_groups(
        sample_slices,
        ["component_id"],
        compute_centroid,
        "component_id long, middle array<double>",
    )
    with_centroids = salted_join(large, stored(centroids, "middles"), ["component_id"])
    flagged = batches.map_groups(
        with_centroids, ["component_id", "slice"], flag_core, small.schema.toDDL()
    )
    return small.union(flagged)


def _assign_tiles(nodes: DataFrame, *columns: str) -> DataFrame:
    """Hash each node to a `slice` and replicate it to every (`low`, `high`) tile with that slice."""
    # Non-core (rim) slices are numbered first and pair with all slices. Core-core pairs are skipped.
    return (
        nodes.filter("rim_slices > 0")
        .selectExpr(
            *columns,
            "IF(in_core, rim_slices + pmod(xxhash64(node), core_slices),"
            " pmod(xxhash64(node), rim_slices)) AS slice",
            "explode(sequence(0, rim_slices + IF(in_core, 0, core_slices) - 1)) AS other",
        )
        .selectExpr("*", "least(slice, other) AS low", "greatest(slice, other) AS high")
    )


def _close_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row masks for a tile's low and high slices, and a match matrix with each pair once."""
    vectors = _unit_vectors(tile["embedding"])
    low, high = (
        pc.equal(tile["slice"], tile[side]).to_numpy() for side in ("low", "high")
    )
    is_close = vectors[low] @ vectors[high].T >= threshold
    return low, high, np.triu(is_close, 1) if (low & high).any() else is_close


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
