"""Build and verify Merkle manifests: one `root` hash per dataset and an inclusion proof (`witness`) per row.

Each source has a tree over its rows, ordered by id, and a top-level tree combines the per-source `subroot`s. A node is
the hex SHA-256 of its children's concatenated digests. The last sibling group of a level may be incomplete, and a
single node is its own root.

Witnesses are built incrementally as leaves are appended. Each complete subtree with an unfinished parent holds one
partial proof step, shared by all its leaves, which later siblings extend. Tasks do this for aligned blocks of leaves.
The block roots are then combined the same way, tier by tier, and their witnesses are propagated back down. A task
processes one block at a time regardless of source size, and texts are hashed map-side, so they are never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tillhouse.llm.arrays import make_list_array
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Each proof step holds the concatenated digests of a node's left (`before`) and right (`after`) siblings.
PROOF = (
    "subroot string, root string, witness array<struct<before: string, after: string>>"
)
_STEP = pa.struct({"before": pa.string(), "after": pa.string()})


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: `arity` children per node, and `block_levels` levels per block (which does not affect digests)."""

    arity: int = 16
    block_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs at least two children, and a block at least one level."
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def block_height(self, tree_size: int) -> int:
        """Return the number of levels per block, which is below `block_levels` only if the tree fits in one block."""
        return sum(self.arity**level < tree_size for level in range(self.block_levels))


def leaf_hash(fields: Iterable[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of `fields`, encoding each value as `<byte length>:<value>`, or `-` if it is null."""
    values = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


class Frontier:
    """Append-only Merkle tree of fixed height. `steps[level][n]` is the proof step for the n-th node of a level."""

    def __init__(self, arity: int, height: int):
        self.arity, self.height = arity, height
        self.steps: list[list[dict[str, str]]] = [[] for _ in range(height)]
        self.root: str | None = None
        self._open_runs = [""] * height

    def append(self, digest: str, level: int = 0) -> None:
        """Append a complete subtree's digest, extending its left siblings' proof steps and starting its own."""
        if level == self.height:
            self.root = digest
            return
        steps = self.steps[level]
        for sibling in steps[len(steps) - len(steps) % self.arity :]:
            sibling["after"] += digest
        steps.append({"before": self._open_runs[level], "after": ""})
        self._open_runs[level] += digest
        if len(steps) % self.arity == 0:
            self._complete_run(level)

    def close(self) -> None:
        """Finalize the tree by hashing the incomplete last sibling group of each level."""
        for level in range(self.height):
            if self._open_runs[level]:
                self._complete_run(level)

    def _complete_run(self, level: int) -> None:
        child_digests, self._open_runs[level] = self._open_runs[level], ""
        self.append(hashlib.sha256(child_digests.encode()).hexdigest(), level + 1)

    def witnesses(self, n_leaves: int, upper_steps: pa.Array) -> pa.Array:
        """Return each leaf's proof steps bottom-up, followed by `upper_steps`, the proof for this tree's root."""
        steps, paths, offset = [], [], 0
        for level, level_steps in enumerate(self.steps):
            paths.append(offset + np.arange(n_leaves) // self.arity**level)
            steps.append(pa.array(level_steps, _STEP))
            offset += len(level_steps)
        paths = np.column_stack(
            [*paths, np.tile(offset + np.arange(len(upper_steps)), (n_leaves, 1))]
        )
        steps = pa.concat_arrays([*steps, upper_steps.cast(_STEP)])
        return make_list_array(
            steps.take(paths.ravel()), np.arange(n_leaves + 1) * paths.shape[1]
        )


def _build_frontier(
    digests: Iterable[str], tree_size: int, shape: TreeShape
) -> Frontier:
    frontier = Frontier(shape.arity, shape.block_height(tree_size))
    for digest in digests:
        frontier.append(digest)
    frontier.close()
    return frontier


def _assign_positions(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's 0-based `position` within its `tree`, and that tree's `size`."""
    ordering = OrderingSpec(("tree",), order)
    numbered_df = ordering.scan(ordering.sliced(nodes), {"number": "1"})
    return numbered_df.selectExpr(
        "tree", "number - 1 AS position", "number_total AS size", "digest", "row"
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Build tiers of blocks bottom-up from numbered nodes. Return the tiers, and each tree's root as a numbered node.

    The `row` column of a block root holds that block's `(tree, block)` key.
    """

    @F.arrow_udf(StringType())
    def compute_block_roots(digests: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_frontier(block_digests.as_py(), size.as_py(), shape).root
                for block_digests, size in zip(digests, sizes)
            ],
            "string",
        )

    tiers = []
    sorted_digests = F.expr(
        "sort_array(arrays_zip(members.position, members.digest)).digest"
    )
    while not tiers or not nodes.where("position > 0").isEmpty():
        blocks = nodes.groupBy(
            "tree", "size", F.expr(f"position DIV {shape.block_size} AS block")
        )
        blocks = blocks.agg(
            F.collect_list(F.struct("position", "digest", "row")).alias("members")
        )
        tiers.append(
            materialize(
                blocks.withColumn(
                    "digest", compute_block_roots(sorted_digests, "size")
                ),
                "merkle-blocks",
            )
        )
        nodes = tiers[-1].selectExpr(
            "tree",
            "block AS position",
            f"(size - 1) DIV {shape.block_size} + 1 AS size",
            "digest",
            "(tree, block) row",
        )
    return tiers, nodes


def _propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate the `PROOF` columns down from `roots`, and return the lowest tier's nodes with their proofs."""
    proofs_df = roots
    n_partitions = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for blocks in reversed(tiers):
        parent_proofs_df = proofs_df.select(
            "row.tree", "row.block", *StructType.fromDDL(PROOF).names
        )
        # Witnesses are much larger than their input, so fix the partition count instead of letting AQE coalesce by size.
        repartitioned_df = blocks.drop("digest").repartition(
            n_partitions, "tree", "block"
        )
        proofs_df = _members_with_proofs(
            repartitioned_df.join(parent_proofs_df, ["tree", "block"], "left"), shape
        )
    return proofs_df


def _members_with_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    schema = StructType(
        [*blocks.schema["members"].dataType.elementType, *StructType.fromDDL(PROOF)]
    )
    arrow_schema = to_arrow_schema(schema)

    def expand_block(block: pa.StructScalar) -> pa.RecordBatch:
        members = block["members"].values
        members = members.take(pc.sort_indices(members.field("position")))
        frontier = _build_frontier(
            members.field("digest").to_pylist(), block["size"].as_py(), shape
        )
        root_columns = (
            pa.repeat(block[name], len(members)) for name in ("subroot", "root")
        )
        witnesses = frontier.witnesses(len(members), block["witness"].values)
        return pa.record_batch(
            [*members.flatten(), *root_columns, witnesses], names=schema.names
        ).cast(arrow_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            expand_block(block)
            for batch in batches
            for block in batch.to_struct_array()
        )

    return blocks.mapInArrow(expand_batches, schema)


def attach_witnesses(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Add `position` within the source, `subroot`, `root` and `witness` to narrow `(doc_id, source, leaf)` rows.

    For an incremental update, hash only the new rows and union them with the `doc_id`, `source` and `leaf` of the
    previous manifest. Null sources and ids sort first, and sources sort by their UTF-8 bytes. Ties on id are broken by
    leaf hash, and duplicate rows become duplicate leaves. Input columns with the same name as a result column are
    replaced; all others pass through. Empty input gives empty output, and therefore no root.
    """
    rows = leaves.drop("position", *StructType.fromDDL(PROOF).names)
    nodes = rows.selectExpr(
        "coalesce('/' || source, '') AS tree", "leaf AS digest", "struct(*) AS row"
    )
    nodes = _assign_positions(
        materialize(nodes, "merkle-leaves"), "row.doc_id", "digest", "to_json(row)"
    )
    source_tiers, subroots = _build_tiers(nodes, shape)
    top_tiers, root = _build_tiers(
        _assign_positions(subroots.withColumn("tree", F.lit("")), "row.tree"), shape
    )

    empty_witness = F.array().cast(StructType.fromDDL(PROOF)["witness"].dataType)
    root = root.withColumns(
        {"subroot": F.col("digest"), "root": F.col("digest"), "witness": empty_witness}
    )
    subroots = _propagate_proofs(top_tiers, root, shape).withColumn(
        "subroot", F.col("digest")
    )
    return _propagate_proofs(source_tiers, subroots, shape).select(
        "row.*", "position", "subroot", "root", "witness"
    )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return one `(doc_id, source, leaf, position, subroot, root, witness)` row per document; see `attach_witnesses`.

    The leaf hash covers all `fields` in full and distinguishes null from the empty string. Other columns are ignored.
    """
    return attach_witnesses(
        documents.select("doc_id", "source", leaf_hash(fields).alias("leaf")), shape
    )


def _with_verification(rows: DataFrame, leaf_col: str) -> DataFrame:
    # Wrap the fold in a generator (explode) so Spark evaluates it once, even though two columns use the result.
    folded_df = rows.withColumn(
        "folded_root",
        F.explode(F.array(fold_witness(F.col(leaf_col), F.col("witness")))),
    )
    return folded_df.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def audit_texts(
    documents: DataFrame,
    received_col: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the manifest and, in the same scan, verify each row with `received_col` substituted for `text`.

    Returns the `build_manifest` columns plus `folded_root`, the root recomputed from the received row's leaf hash and
    the original witness, and `verified`, which is true if that equals `root`.
    """
    received_leaf = leaf_hash(
        received_col if field == "text" else field for field in fields
    )
    leaves = documents.select(
        "doc_id",
        "source",
        leaf_hash(fields).alias("leaf"),
        F.when(~F.col(received_col).eqNullSafe(F.col("text")), received_leaf).alias(
            "presented"
        ),
    )
    manifest = attach_witnesses(leaves, shape).withColumn(
        "presented", F.coalesce("presented", "leaf")
    )
    return _with_verification(manifest, "presented").drop("presented")


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Return `(doc_id, leaf, verified)` per document: whether the manifest proves its leaf is included under `root`.

    Only `root` has to be trusted. Modified or inserted rows fail, even if the manifest was tampered with to match.
    """
    entries = _with_verification(
        manifest.select("leaf", "witness", F.lit(root).alias("root")), "leaf"
    )
    verified_leaves = materialize(
        entries.where("verified").select("leaf", "verified").distinct(), "proved-leaves"
    )
    leaves = materialize(
        documents.select("doc_id", leaf_hash(fields).alias("leaf")), "merkle-leaves"
    )
    indexed_leaves = leaves.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS line"
    )
    return skew_join(
        indexed_leaves, verified_leaves, ["leaf"], ["file", "line"], "left"
    ).selectExpr("doc_id", "leaf", "verified IS TRUE AS verified")
