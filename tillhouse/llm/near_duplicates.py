"""Cluster near-duplicate documents with an LSH forest.

1. Documents with identical shingle sets are linked to one representative, and only that one is processed further.
2. The forest's trees are range partitioned and sorted, so a bucket of any size is spread across tasks. Crowded buckets
   are split until their leaves are small. Each document is first compared only with its longest-prefix neighbours and
   one hub, which is enough to connect a cluster of copies.
3. Candidate pairs are verified on their full shingle sets, and the resulting edges define connected components.
4. Buckets that still span several components are compared exactly, in tiles. In crowded buckets, a prefix filter on the
   rarest shingles first removes documents that cannot match another component. Each tile is screened with compact
   bitmaps that bound the overlaps, and full shingle sets are joined in only for the remaining candidates.

Two matching documents therefore end up in the same component whenever they share a root (an LSH bucket), and no step
enumerates all pairs in a cluster.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.arrays import make_list_array, slices
from tillhouse.llm.frames import (
    MAX_BROADCAST_KEYS,
    annotate,
    broadcast_if_small,
    id_from_row_key,
    row_key,
)
from tillhouse.llm.minhash import LSHForest, parity_bitmaps
from tillhouse.llm.tiles import assign_tiles, map_tiles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import look_up
from tillhouse.scratch import materialize, materialized_briefly

NODE = "struct<id: long, content: long>"
LINK = f"high {NODE}, low {NODE}"
SKETCH = "size long, digest binary, places array<struct<root: long, path: long>>"
NEIGHBOURS = f"node {NODE}, root long, depth long, common long, crowded boolean, neighbours array<{NODE}>"
# Approximate limits on the number of shingles and documents on each side of a tile.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 19, 1 << 10
SLICE_BYTES = 2 << 20


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key("doc_id", "text").alias("node"), "text")


def _to_canonical_edges(rows: DataFrame) -> DataFrame:
    return rows.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from each document to the smallest node with an identical shingle set."""
    min_nodes = (
        sketches.groupBy("digest")
        .agg(*aliased_columns(other="min(node)", n="count(*)"))
        .filter("n > 1")
    )
    return _to_canonical_edges(
        look_up(
            sketches,
            min_nodes,
            ["digest"],
            "inner",
            small=sketches.count() <= MAX_BROADCAST_KEYS,
        )
    )


def _build_forest_entries(sketches: DataFrame, forest: LSHForest) -> DataFrame:
    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (forest.neighbours(batch) for batch in batches if len(batch))

    deduplicated = sketches.groupBy("digest", "size").agg(
        *aliased_columns(node="min(node)", places="any_value(places)")
    )
    entries = deduplicated.select("node", "size", F.inline("places"))
    sort_keys = ("root", "path", "node")
    return (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_neighbours, NEIGHBOURS)
    )


def _first_candidates(entries: DataFrame, small: bool) -> DataFrame:
    """Pair each document with its neighbours in the tree with the longest common prefix, and its most frequent hub.

    The hub of a crowded bucket is the document with the greatest total depth across all trees. In a cluster of edited
    copies this is the original or close to it, and copies that differ from each other often still match the hub.
    """
    node_stats = entries.groupBy("node").agg(
        *aliased_columns(
            total_depth="sum(depth)",
            closest="max_by(neighbours, struct(size(neighbours) > 0, common, root))",
        )
    )
    members = entries.filter("crowded").select("root", "node")
    member_depths = look_up(
        members, node_stats.select("node", "total_depth"), ["node"], small=small
    )
    hubs = member_depths.groupBy("root").agg(
        *aliased_columns(hub="max(struct(total_depth, node)).node")
    )
    hub_pairs = (
        look_up(members, hubs, ["root"], small=small)
        .groupBy("node")
        .agg(*aliased_columns(other="mode(hub, true)"))
    )
    return _to_canonical_edges(
        node_stats.select("node", F.explode("closest").alias("other")).union(hub_pairs)
    ).distinct()


def _compute_shingle_sets(
    documents: DataFrame, nodes: DataFrame, forest: LSHForest
) -> DataFrame:
    """Compute shingle sets for the given nodes only. Rereading the texts is cheaper than storing every set."""
    candidate_nodes = broadcast_if_small(
        materialize(nodes.distinct(), "candidate-nodes")
    )
    texts = (
        _select_keyed_texts(documents)
        .join(candidate_nodes, "node", "left_semi")
        .dropDuplicates(["node"])
    )

    def compute_shingles(batch: pa.Array) -> dict[str, pa.Array]:
        return {"shingles": make_list_array(*forest.shingle_sets(batch))}

    return annotate(
        texts, compute_shingles, "shingles array<long>", slice_bytes=SLICE_BYTES
    ).drop("text")


def _confirmed(pairs: DataFrame, sets: DataFrame, forest: LSHForest) -> DataFrame:
    joined = pairs.join(sets.toDF("low", "low_set"), "low").join(
        sets.toDF("high", "high_set"), "high"
    )
    overlap = F.size(F.array_intersect("low_set", "high_set")).cast("long")
    size_sum = F.size("low_set").cast("long") + F.size("high_set")
    return joined.filter(forest.is_linked(overlap, size_sum)).select("high", "low")


def _find_unresolved_documents(
    entries: DataFrame, components: DataFrame, small: bool
) -> DataFrame:
    """Return the documents, with their components, in buckets that span more than one component.

    For buckets that are not crowded, `group` is a hash of the smallest node, so it is consistent across trees.
    """
    members = entries.join(broadcast_if_small(components), "node", "left")
    members = members.selectExpr(
        "root", "node", "crowded", "coalesce(component, node) AS component"
    )
    buckets = members.groupBy("root").agg(
        *aliased_columns(
            mixed="min(component) != max(component)", lowest="xxhash64(min(node))"
        )
    )
    unresolved = look_up(members, buckets.filter("mixed"), ["root"], "inner", small)
    return unresolved.selectExpr(
        "node", "component", "IF(crowded, NULL, lowest) AS group"
    ).distinct()


def _prefixes(
    crowded_docs: DataFrame, sets: DataFrame, min_percent: int, small: bool
) -> DataFrame:
    """Return each document's shingles that could be the rarest one it shares with a match in another component.

    This is the prefix filter of Xiao et al. (2008). The number of shingles remaining from a given shingle onward bounds
    the overlap, and hence the size of a match (`largest_partner`). `group` identifies the largest component that
    contains the shingle.
    """
    # Rank components by size with a single long, so the aggregation over all shingles stays a plain hash aggregate.
    rank = "shiftleft(bigint(length(bin(count(*)))), 56) + shiftrightunsigned(xxhash64(component), 8)"
    ranked = look_up(
        crowded_docs,
        crowded_docs.groupBy("component").agg(*aliased_columns(rank=rank)),
        ["component"],
        small=small,
    )
    shingles = look_up(
        sets, ranked.select("node", "rank"), ["node"], "inner", small
    ).selectExpr(
        "node", "rank", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        *aliased_columns(n="count(*)", group="max(rank)", least="min(rank)")
    )
    shared_shingles = look_up(
        shingles,
        shingle_stats.filter("least != group").drop("least"),
        ["shingle"],
        "inner",
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
        .cast("long")
    )
    return (
        shared_shingles.withColumn("rest", suffix_length)
        .filter(f"100 * rest >= {min_percent} * size")
        .selectExpr(
            "* EXCEPT (n, rest)",
            f"{100 + min_percent} * rest DIV {min_percent} - size AS largest_partner",
        )
    )


def _filter_candidates(prefixes: DataFrame) -> DataFrame:
    """Keep documents that may have a match in their group. Those outside the group's own component are active."""
    prefixes, small = (
        prefixes.withColumn("is_active", F.expr("rank != group")),
        prefixes.count() <= MAX_BROADCAST_KEYS,
    )
    bounds_template = "struct(min(size) {0} AS smallest, max(largest_partner) {0} AS largest_accepted)"
    size_bounds = prefixes.groupBy("shingle").agg(
        *aliased_columns(
            anyone=bounds_template.format(""),
            active=bounds_template.format("FILTER (WHERE is_active)"),
        )
    )
    return (
        look_up(prefixes, size_bounds, ["shingle"], small=small)
        .withColumn("partner", F.expr("IF(is_active, anyone, active)"))
        .filter(
            "partner.smallest <= largest_partner AND size <= partner.largest_accepted"
        )
        .select("group", "node", "is_active")
        .distinct()
    )


def _with_bitmaps(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's set `size`, parity `bitmap` and tile `weight`. Expects `members` to be materialized."""

    @F.arrow_udf(BinaryType())
    def compute_bitmaps(shingles: pa.Array) -> pa.Array:
        chunks = slices(shingles, shingles.value_lengths().to_numpy(), BLOCK_SHINGLES)
        return (
            pa.chunked_array(list(map(parity_bitmaps, chunks)), pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    bitmaps = sets.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    ).select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        compute_bitmaps("shingles").alias("bitmap"),
    )
    weighted = bitmaps.withColumn(
        "weight", F.col("size") + BLOCK_SHINGLES // BLOCK_DOCUMENTS
    )
    return materialize(members.join(weighted, "node"), "contenders")


def _find_cross_component_edges(
    unresolved: DataFrame, sets: DataFrame, forest: LSHForest, small: bool
) -> DataFrame:
    """Return cross-component edges that give the same connectivity as all matches within the unresolved buckets."""
    uncrowded_docs = unresolved.filter("group IS NOT NULL").withColumn(
        "is_active", F.lit(True)
    )
    crowded_docs = unresolved.filter("group IS NULL").drop("group")
    with materialized_briefly(
        _prefixes(crowded_docs, sets, forest.min_percent, small), "prefixes"
    ) as prefixes:
        members = uncrowded_docs.unionByName(
            look_up(_filter_candidates(prefixes), crowded_docs, ["node"], small=small)
        )
        members = _with_bitmaps(materialize(members, "contenders"), sets)
    tiled = assign_tiles(members, ["group"], BLOCK_SHINGLES)
    screened = map_tiles(
        tiled, ["group"], forest.screen, tiled.drop("size", "bitmap").schema
    )
    return map_tiles(
        screened.join(sets, "node"), ["group"], forest.connect, LINK
    ).filter("high != low")


def _compute_components(
    documents: DataFrame, sketches: DataFrame, forest: LSHForest
) -> DataFrame:
    """Map each `node` to the smallest node of its `component`, omitting the smallest nodes themselves."""
    sketches = sketches.filter("size > 0")
    entries = materialize(_build_forest_entries(sketches, forest), "forest-entries")
    # The entry count is an upper bound on the size of any table keyed by node, root or component.
    small = entries.count() <= MAX_BROADCAST_KEYS
    with materialized_briefly(
        _compute_shingle_sets(documents, entries.select("node"), forest), "shingle-sets"
    ) as sets:
        edges = _confirmed(_first_candidates(entries, small), sets, forest).union(
            _exact_duplicate_edges(sketches)
        )
        components = connected_components(edges, MAX_BROADCAST_KEYS)
        unresolved = materialize(
            _find_unresolved_documents(entries, components, small), "unsettled"
        )
        if unresolved.isEmpty():
            return components
        merges = connected_components(
            _find_cross_component_edges(unresolved, sets, forest, small),
            MAX_BROADCAST_KEYS,
        )
    remapped = components.join(
        broadcast_if_small(merges.toDF("component", "merged")), "component", "left"
    )
    return remapped.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(merges)


@contextmanager
def _materialize_sketches(
    documents: DataFrame, forest: LSHForest
) -> Iterator[DataFrame]:
    sketched = annotate(
        _select_keyed_texts(documents), forest.sketch, SKETCH, slice_bytes=SLICE_BYTES
    )
    with materialized_briefly(sketched.drop("text"), "sketches") as sketches:
        yield sketches


def find_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Assign each `(doc_id, text)` row to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle length has one
    shingle, and a null or blank text matches nothing. Rows that share an id are treated as separate documents. Rows
    with a null id match like any other, and `component_id` is null only if every id in the cluster is null. Other
    columns are ignored.
    """
    with _materialize_sketches(documents, forest) as sketches:
        components = _compute_components(documents, sketches, forest)
        rows = materialize(sketches.select("node", "size"), "set-sizes")
    rows = rows.join(broadcast_if_small(components), "node", "left")
    doc_id = id_from_row_key(F.col("node"))
    component_id = id_from_row_key(F.coalesce("component", "node"))
    n_shingles = F.col("size").alias("n_shingles")
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return rows.select(
        doc_id.alias("doc_id"), n_shingles, component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the smallest id, breaking ties by text hash."""
    with _materialize_sketches(documents, forest) as sketches:
        dropped_nodes = _compute_components(documents, sketches, forest).select("node")
        repeated_nodes = (
            sketches.filter("size > 0")
            .groupBy("node")
            .count()
            .filter("count > 1")
            .select("node")
        )
        repeated_nodes = materialize(
            repeated_nodes.join(dropped_nodes, "node", "left_anti"), "repeated-rows"
        )
    rows = documents.select(
        F.struct("*").alias("row"), row_key("doc_id", "text").alias("node")
    )
    deduplicated = rows.join(
        broadcast_if_small(dropped_nodes.union(repeated_nodes)), "node", "left_anti"
    )
    if not repeated_nodes.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(repeated_nodes), "node", "left_semi"
            ).dropDuplicates(["node"])
        )
    return deduplicated.select("row.*")
