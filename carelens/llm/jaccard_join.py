"""An exact self-join of documents by the Jaccard similarity of their word shingles.

See `segments` for the signature scheme, which guarantees no false negatives. The join prunes in
stages, so that neither exact duplicates nor common passages cause an all-pairs comparison:

1. Documents with identical shingle sets form an *equivalence class*, represented by its minimum
   `doc_id`.
2. A class with enough unique segments cannot match any other and is pruned. The rest are
   *candidates*, and only their segments and one-deletion neighbourhoods are indexed.
3. Each candidate is assigned to a *cluster* (`family`), whose representative is the most typical
   document containing the candidate's most frequent segment. A candidate that matches its
   representative is marked `settled`. Clusters are split into *blocks* of bounded size.
4. Each candidate probes the signatures whose posting lists contain the fewest blocks. Lists with
   only one cluster's settled members cost nothing, since those are already connected, and a
   candidate with enough such segments needs no further probes.
5. Candidate pairs are verified on their exact shingles, in one *tile* for each pair of blocks that
   has any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    expr,
    flatten,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from carelens.llm import batches
from carelens.llm.batches import Columns, run_ids
from carelens.llm.corpus import sanitize_text
from carelens.llm.relational import lookup_join, deduplicate_by_id, stored
from carelens.llm.segments import Similarity
from carelens.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from carelens.operators.components import connected_components

# Approximate block size in shingles, or in documents if the documents are short.
BLOCK_SHINGLES = 1 << 16
BLOCK_DOCUMENTS = 256

# Shingles per dense matrix chunk when computing a tile's intersection sizes.
_MATRIX_COLUMNS = 4096


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

    `component_id` is the minimum id in the document's connected component, and `class_id` is the
    minimum id with the same shingle set. A text that is null or has no words has no shingles and
    matches nothing. Rows with a null id are dropped, and duplicate ids keep the minimum text. The
    threshold is inclusive, and texts are never truncated. Other columns are ignored, and empty
    input gives empty output.
    """
    return _groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"), similarity
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (`a` < `b`, `shared`, `union`) and each document's class.

    Edge cases are handled as in `similar_groups`. The number of pairs is quadratic in the size of
    a near-duplicate group, so prefer that function when only the groups are needed.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", sanitize_text()
    )
    classes = _equivalence_classes(texts, similarity)
    candidates = _candidate_classes(texts, classes, similarity)
    segments = _segment_signatures(candidates, similarity)
    members = _precluster_candidates(candidates, segments).withColumn(
        "settled", lit(False)
    )
    tiles = _candidate_tiles(candidates, segments, members, similarity)
    schema = "a long, b long, shared long, union long"
    edges = batches.map_groups(
        tiles, ["tile"], lambda tile: _verify_tile(tile, similarity), schema
    )
    pairs = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "shared", "`union`"
    )
    return pairs.filter("a != b").distinct(), classes


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the full row with the minimum `doc_id` in each group, and all rows with a null id."""
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_docs = deduplicate_by_id(rows, "doc_id")
    duplicates = (
        _groups(unique_docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduped = lookup_join(
        unique_docs.drop("text"),
        stored(duplicates, "duplicates"),
        ["doc_id"],
        "left_anti",
    )
    return deduped.select("row.*").union(docs.filter("doc_id IS NULL"))


def _groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text())
    classes = _equivalence_classes(texts, similarity)
    candidates = _candidate_classes(texts, classes, similarity)
    segments = _segment_signatures(candidates, similarity)
    members = _verify_against_representatives(
        candidates, _precluster_candidates(candidates, segments), similarity
    )

    def find_spanning_edges(tile: pa.Table) -> Columns:
        edges = _verify_tile(tile, similarity, "label")
        return batches.spanning_edges(edges["a"], edges["b"])

    cross_candidates = _cross_component_candidates(segments, members, similarity)
    tiles = _candidate_tiles(candidates, segments, cross_candidates, similarity)
    edges = batches.map_groups(tiles, ["tile"], find_spanning_edges, "a long, b long")
    # Settled members are labelled with their representative's id, but the representative itself
    # may have a different label.
    labels = _with_component_labels(members).select("doc_id", "label")
    rep_edges = labels.join(
        members.selectExpr("family AS doc_id").distinct(), "doc_id", "left_semi"
    )
    components = connected_components(edges.union(rep_edges)).toDF("label", "component")

    assigned = lookup_join(labels, components, ["label"], "left")
    assigned = assigned.selectExpr(
        "doc_id AS class_id", "nvl(component, label) AS component"
    )
    min_ids = assigned.groupBy("component").agg(F.min("class_id").alias("component_id"))
    mapping = lookup_join(assigned, stored(min_ids, "least-ids"), ["component"]).drop(
        "component"
    )
    return lookup_join(
        classes, stored(mapping, "components"), ["class_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, class_id) AS component_id",
        "class_id",
    )


def _equivalence_classes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_digests(batch: pa.RecordBatch) -> Columns:
        sets = hashed_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.each()]
        return {"doc_id": batch["doc_id"], "n_shingles": sets.sizes, "digest": digests}

    hashed = batches.map_texts(
        texts, compute_digests, "doc_id long, n_shingles long, digest binary"
    )
    fingerprints = stored(hashed, "sets")
    duplicates = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    classes = lookup_join(
        fingerprints, stored(duplicates, "copied-sets"), ["digest"], "left"
    )
    return classes.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(copies, 1) AS copies",
    )


def _candidate_classes(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the classes that may have a match, with text and `oddness` (unique segment ratio).

    A segment is unique to a class if its document frequency equals the class size. Comparing these
    counts avoids the join that would be needed to deduplicate the texts first.
    """
    unique_counts = (
        similarity.signatures(texts)
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .groupBy("doc_id", "copies")
        .agg(
            expr(
                "array(count_if(signature & 1 = 0), count_if(signature & 1 = 1)) AS own"
            )
        )
    )
    representatives = classes.filter("doc_id = class_id").drop("class_id")
    candidates = (
        similarity.placements(
            representatives.join(unique_counts, ["doc_id", "copies"], "left")
        )
        .withColumn("own", expr("nvl(own[band & 1], 0)"))
        .filter("own <= to_any")
        .groupBy("doc_id", "n_shingles")
        .agg(expr("float(min(own / segments)) AS oddness"))
    )
    return stored(
        lookup_join(texts, stored(candidates, "unproven"), ["doc_id"]), "suspects"
    )


def _segment_signatures(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    texts = candidates.select("doc_id", "oddness", "text")
    return stored(
        similarity.signatures(texts, "band", "segment", "is_home", "held"), "segments"
    )


def _precluster_candidates(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each candidate's `doc_id`, `n_shingles`, cluster (`family`) and block (`slice`)."""
    # Skip segments with at most one shingle, which match by chance.
    informative = segments.filter("held > 1")
    shared_segments = (
        informative.groupBy("signature")
        .agg(
            count("*").alias("holders"),
            F.min(struct("oddness", "doc_id")).alias("head"),
        )
        .filter("holders > 1")
    )
    assignments = (
        informative.select("signature", "doc_id")
        .join(stored(shared_segments, "shared-segments"), "signature")
        .groupBy("doc_id")
        .agg(expr("min(struct(-holders, head)).head.doc_id AS family"))
    )
    joined = candidates.select("doc_id", "n_shingles").join(
        assignments, "doc_id", "left"
    )
    members = stored(
        joined.withColumn("family", coalesce("family", "doc_id")), "families"
    )
    cost = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    sizes = members.groupBy("family").agg(
        ceil(F.sum(cost) / BLOCK_SHINGLES).alias("slices")
    )
    sized = lookup_join(
        members, stored(sizes.filter("slices > 1"), "large"), ["family"], "left"
    )
    return sized.selectExpr(
        *members.columns, "pmod(xxhash64(doc_id), nvl(slices, 1)) AS slice"
    )


def _verify_against_representatives(
    candidates: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a `settled` flag that is true if the member matches its cluster's representative."""

    def verify_block(tile: pa.Table) -> Columns:
        probe_rows = tile.filter(~tile["is_host"].to_numpy())
        is_match = np.isin(probe_rows["doc_id"], _verify_tile(tile, similarity)["a"])
        return probe_rows.append_column("settled", [is_match])

    reps = members.selectExpr(
        "family AS doc_id", "family", "slice", "true AS is_host"
    ).distinct()
    rows = members.withColumn("is_host", lit(False)).unionByName(
        reps, allowMissingColumns=True
    )
    tiles = lookup_join(
        candidates.select("doc_id", "text"), stored(rows, "seats"), ["doc_id"]
    )
    schema = "doc_id long, n_shingles long, family long, slice long, settled boolean"
    return stored(
        batches.map_groups(tiles, ["family", "slice"], verify_block, schema), "members"
    )


def _with_component_labels(members: DataFrame) -> DataFrame:
    """Add a `label` column. Members with the same label are known to be connected."""
    return members.withColumn("label", expr("IF(settled, family, doc_id)"))


def _cross_component_candidates(
    segments: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the members that share enough segments with other labels to possibly match one."""
    labelled = lookup_join(
        segments, _with_component_labels(members).select("doc_id", "label"), ["doc_id"]
    )
    signatures = labelled.groupBy("signature").agg(
        expr("min(label) != max(label) AS is_mixed")
    )
    shared = lookup_join(
        segments, stored(signatures.filter("is_mixed"), "mixed-lists"), ["signature"]
    )
    candidates = (
        similarity.placements(members)
        .join(shared.groupBy("doc_id", "band").count(), ["doc_id", "band"])
        .filter("segments - count <= to_any")
    )
    return stored(candidates.select(members.columns).distinct(), "outgoing")


def _cross_component_signatures(
    candidates: DataFrame,
    segments: DataFrame,
    labels: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the segment (`is_whole`) and deletion signatures that can match across labels."""
    segment_cols = ["band", "segment", "is_home"]
    labelled = lookup_join(
        segments.select("signature", "doc_id", *segment_cols), labels, ["doc_id"]
    )
    only_label = when(F.min("label") == F.max("label"), F.min("label"))
    index = stored(
        labelled.groupBy("signature").agg(only_label.alias("only_label")), "signatures"
    )

    texts = lookup_join(candidates.select("doc_id", "text"), labels, ["doc_id"])
    matched = similarity.signatures(texts, *segment_cols, deletions=True).join(
        index, "signature"
    )
    deletions = stored(
        matched.filter("NOT only_label <=> label").drop("only_label"), "deletions"
    )
    multi_label = index.filter("only_label IS NULL").select("signature")
    shared = stored(
        multi_label.union(deletions.select("signature")).distinct(), "contested"
    )
    entries = labelled.join(shared, "signature", "left_semi").withColumn(
        "is_whole", lit(True)
    )
    entries = entries.unionByName(deletions.withColumn("is_whole", lit(False)))
    return stored(entries.drop("label"), "entries")


def _allocate_probes(
    entries: DataFrame, postings: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Select the cheapest posting lists (`signature`, `is_whole`) each `doc_id` must probe.

    A segment's first probe (`proof` = 1) looks it up in the segment index. The second, which
    requires the first, looks up the segment in the deletion index and its deletions in the segment
    index. Probes with no posting list have zero cost.
    """
    lookups = entries.selectExpr(
        *("doc_id", "band", "segment", "signature"),
        "inline(IF(is_whole, array((1, true), (2, false)), array((2, true)))) AS (proof, is_whole)",
    )
    costs = postings.groupBy("signature", "is_whole").agg(count("*").alias("cost"))
    # Rank second probes even if they have no postings, since dropping the first drops them too.
    probes = lookups.join(stored(costs, "costs"), ["signature", "is_whole"], "left")
    sizes = similarity.placements(members.select("doc_id", "n_shingles"))
    skip_budget = sizes.selectExpr(
        "doc_id", "band", "2 * segments - (to_smaller + 1) AS spare"
    )

    by_segment = Window.partitionBy("doc_id", "band", "segment")
    cost1, cost2 = (
        F.sum(expr(f"IF(proof = {n}, cost, 0)")).over(by_segment) for n in (1, 2)
    )
    probe_cost = when(col("proof") == 1, cost1).otherwise(greatest(cost1, cost2))
    by_cost_desc = Window.partitionBy("doc_id", "band").orderBy(
        desc("price"), desc("proof"), "segment"
    )
    return (
        probes.fillna({"cost": 0})
        .join(skip_budget, ["doc_id", "band"])
        .withColumn("price", probe_cost)
        .withColumn("rank", dense_rank().over(by_cost_desc))
        .filter("rank > spare AND cost > 0")
        .select("doc_id", "signature", "is_whole")
    )


def _candidate_tiles(
    candidates: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return each `tile`'s documents, from one probe block and one indexed block (`is_host`)."""
    join_keys = ["signature", "is_whole"]
    cluster_keys = ["family", "settled"]
    sort_key = struct("n_shingles", "doc_id")

    def group_by_block(df: DataFrame) -> DataFrame:
        blocks = lookup_join(df, members, ["doc_id"]).groupBy(
            *join_keys, *cluster_keys, "slice"
        )
        return blocks.agg(
            collect_set("doc_id").alias("ids"),
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
        )

    labels = _with_component_labels(members).select("doc_id", "label")
    entries = _cross_component_signatures(candidates, segments, labels, similarity)
    postings = stored(group_by_block(entries.filter("is_home")).drop("high"), "lists")
    probes = group_by_block(
        _allocate_probes(entries, postings, members, similarity)
    ).select(
        *join_keys,
        struct(*cluster_keys, "slice").alias("origin"),
        col("ids").alias("visitors"),
        "high",
    )
    # Join on clusters before blocks, so that a settled cluster's self-pairs are pruned in one step.
    block_pairs = (
        probes.join(
            stored(
                postings.select(*join_keys, *cluster_keys).distinct(), "list-families"
            ),
            join_keys,
        )
        .filter("NOT (settled AND origin.settled AND family = origin.family)")
        .join(postings, [*join_keys, *cluster_keys])
        .filter("low < high")
    )
    sides = (array_distinct(flatten(collect_set(side))) for side in ("visitors", "ids"))
    tile_members = (
        block_pairs.groupBy(xxhash64("origin", *cluster_keys, "slice").alias("tile"))
        .agg(array(*sides).alias("sides"))
        .selectExpr("tile", "posexplode(sides) AS (side, ids)")
        .selectExpr("tile", "side = 1 AS is_host", "explode(ids) AS doc_id")
    )
    tile_members = stored(lookup_join(tile_members, labels, ["doc_id"]), "tiles")
    return lookup_join(candidates.select("doc_id", "text"), tile_members, ["doc_id"])


def _verify_tile(
    tile: pa.Table, similarity: Similarity, name: str = "doc_id"
) -> Columns:
    """Return matching pairs of probe (`a`) and indexed (`b`) rows, identified by column `name`."""
    sets = exact_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    is_indexed = tile["is_host"].to_numpy()
    row_ids = run_ids(sets.sizes)
    on_side = np.zeros((2, len(sets.members)), bool)
    on_side[is_indexed[row_ids].astype(int), sets.members] = True
    on_both = on_side.all(axis=0)
    is_shared = on_both[sets.members]
    rows = row_ids[is_shared]
    columns = (np.cumsum(on_both) - 1)[sets.members[is_shared]]

    probe_rows = np.flatnonzero(~is_indexed)
    index_rows = np.flatnonzero(is_indexed)
    intersection = np.zeros((len(probe_rows), len(index_rows)), np.int64)
    for start in range(0, on_both.sum(), _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(tile), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[probe_rows] @ incidence[index_rows].T).astype(
            np.int64
        )
    union = sets.sizes[probe_rows, None] + sets.sizes[index_rows] - intersection
    matches = np.nonzero(similarity.links(intersection, union))
    ids = tile[name].to_numpy()
    pairs = {"a": ids[probe_rows[matches[0]]], "b": ids[index_rows[matches[1]]]}
    return pairs | {"shared": intersection[matches], "union": union[matches]}
