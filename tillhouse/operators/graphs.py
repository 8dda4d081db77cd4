"""Connected components and root finding, each with an iteration count logarithmic in the path length.

Every iteration is materialized to shared storage, which keeps query plans short and limits recomputation after an
executor failure to one iteration.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import skew_join, look_up
from tillhouse.scratch import materialize


def _min_neighbours(edges: DataFrame, scope: list[str]) -> DataFrame:
    return edges.groupBy("high", *scope).agg(*aliased_columns(lowest="min(low)"))


def _large_star(edges: DataFrame, scope: list[str], small: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    minima = _min_neighbours(edges, scope).withColumnRenamed("high", "low")
    return look_up(edges, minima, [*scope, "low"], small=small).selectExpr(
        *scope, "high", "least(low, lowest) AS low"
    )


def _small_star(edges: DataFrame, scope: list[str], small: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = look_up(
        edges, _min_neighbours(edges, scope), [*scope, "high"], small=small
    )
    return joined.selectExpr(
        *scope, "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes = endpoints.groupBy(*scope, "node").agg(
        *aliased_columns(tangled="bool_or(is_high) AND count(*) > 1")
    )
    return nodes.filter("tangled").isEmpty()


def connected_components(edges: DataFrame, broadcast_threshold: int = 0) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given edges `(high, low)` with high > low.

    Any other columns, such as the marketplace, identify separate graphs. Each component's smallest node is omitted.

    Uses the alternating large-star and small-star algorithm of Kiveris et al. (2014). Neighbours are aggregated, never
    collected into lists, so high-degree nodes are safe. The edge count never grows, so with fixed-size node ids the
    lookups can be broadcast if the graph has fewer than `broadcast_threshold` edges.
    """
    scope = [column for column in edges.columns if column not in ("high", "low")]
    edges = materialize(edges.distinct(), "edges")
    small = broadcast_threshold > 0 and edges.count() < broadcast_threshold
    while not _is_star_forest(edges, scope):
        edges = materialize(
            _small_star(_large_star(edges, scope, small), scope, small), "edges"
        )
    return edges.selectExpr(*scope, "high AS node", "low AS component")


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's `root` and `depth`, given one `(marketplace, node, parent)` link per node.

    A root is a node with no link, a null parent or itself as parent. Both columns are null for nodes that are in a
    cycle or lead into one.

    Uses pointer jumping: each iteration doubles how far unresolved nodes look ahead. If any unresolved path has a
    root, the nearest unresolved node reaches it in the next iteration. Once an iteration resolves nothing, only cycles
    remain.
    """
    nodes = materialize(
        links.selectExpr(
            "marketplace",
            "node",
            "coalesce(parent, node) AS target",
            "coalesce(parent != node, false) AS is_open",
            "bigint(is_open) AS depth",
        ),
        "chains",
    )
    resolved = nodes.filter("NOT is_open")
    pending = nodes.filter("is_open")
    previous_count = None
    pending_count = pending.count()
    while pending_count not in (0, previous_count):
        hops = resolved.union(pending).selectExpr(
            "marketplace", "node AS target", "struct(target, is_open, depth) hop"
        )
        advanced = skew_join(
            pending, hops, ["marketplace", "target"], ["node"], "left"
        ).selectExpr(
            "marketplace",
            "node",
            "coalesce(hop.target, target) AS target",
            "coalesce(hop.is_open, false) AS is_open",
            "depth + coalesce(hop.depth, 0) AS depth",
        )
        advanced = materialize(advanced, "chains")
        resolved = resolved.union(advanced.filter("NOT is_open"))
        pending = advanced.filter("is_open")
        previous_count = pending_count
        pending_count = pending.count()
    return resolved.union(pending).selectExpr(
        "marketplace",
        "node",
        "IF(is_open, NULL, target) AS root",
        "IF(is_open, NULL, int(depth)) AS depth",
    )
