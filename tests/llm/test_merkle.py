"""Test the manifest against in-memory reference Merkle trees. All texts, including tampered ones, are synthetic."""

import hashlib
from collections import Counter
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import merkle
from tillhouse.llm.merkle import DOCUMENT_FIELDS, Frontier, TreeShape
from tillhouse.llm.queries import document_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of `nodes` and the witness (inclusion proof) for each node."""
    positions, witnesses = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, witness in zip(positions, witnesses):
            start = position - position % arity
            witness.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], witnesses


def reference_manifest(rows: list[tuple], arity: int = 16) -> Counter:
    """Return a multiset of `(doc_id, source, leaf, position, subroot, root, witness)` for `DOCUMENT_FIELDS` rows."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    source_groups = [
        sorted(
            (r[0] is not None, r[0], reference_leaf_hash(r))
            for r in rows
            if r[1] == source
        )
        for source in sources
    ]
    subtrees = [
        build_reference_tree([leaf for *_, leaf in group], arity)
        for group in source_groups
    ]
    root, subroot_witnesses = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return Counter(
        (
            doc_id,
            source,
            leaf,
            position,
            subroot,
            root,
            (*witnesses[position], *subroot_witness),
        )
        for source, group, (subroot, witnesses), subroot_witness in zip(
            sources, source_groups, subtrees, subroot_witnesses
        )
        for position, (_, doc_id, leaf) in enumerate(group)
    )


def collect_manifest_entries(manifest_df) -> Counter:
    rows = manifest_df.select(
        "doc_id", "source", "leaf", "position", "subroot", "root", "witness"
    ).collect()
    return Counter((*row[:-1], tuple(map(tuple, row.witness))) for row in rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows: one source holds a third of them, while others fill a tree exactly or have a single row."""
    rng = Random(11)
    source_sizes = {
        "hot": 70,
        None: 9,
        "": 27,
        "Z": 1,
        "a": 10,
        "é": 3,
        "￿": 2,
        "\U0001f600": 4,
    }
    source_sizes |= {f"s{n}": 1 + n % 4 for n in range(24)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 5000), len(sources))
    regular_rows = [
        (doc_id, source, "en", 7, generate_text(rng, 5))
        for doc_id, source in zip(ids, sources)
    ]
    edge_case_rows = [
        (7, "hot", None, None, text) for text in (*EDGE_CASE_TEXTS, "long " * 200_000)
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        *[(None, "a", "", 0, "twice")] * 2,
        (None,) * 5,
        regular_rows[0],
    ]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_incremental_witnesses_match_reference_tree(arity):
    for size in [*range(1, 40), 255, 256, 257]:
        leaves = [digest(str(n)) for n in range(size)]
        frontier = Frontier(arity, TreeShape(arity, 9).block_height(size))
        for leaf in leaves:
            frontier.append(leaf)
        frontier.close()
        witnesses = frontier.witnesses(size, pa.array([])).to_pylist()
        steps = [[tuple(step.values()) for step in witness] for witness in witnesses]
        assert (frontier.root, steps) == build_reference_tree(leaves, arity)


def test_appending_sibling_updates_pending_witnesses():
    frontier = Frontier(arity=2, height=2)
    for leaf in "abc":
        frontier.append(leaf)
    assert frontier.steps[1] == [{"before": "", "after": ""}] and frontier.root is None
    frontier.append("d")
    assert frontier.steps[1][0]["after"] == digest("cd") and frontier.root == digest(
        digest("ab") + digest("cd")
    )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2)])
def test_edge_case_manifest_matches_reference_for_any_block_size(spark, rows, shape):
    documents_df = (
        with_conflicting_columns(table(spark, COLUMNS, rows))
        .withColumn("leaf", F.lit(0))
        .repartition(5)
    )
    with patch.object(
        merkle, "_members_with_proofs", wraps=merkle._members_with_proofs
    ) as proofs_spy:
        assert collect_manifest_entries(
            merkle.build_manifest(documents_df, shape=shape)
        ) == reference_manifest(rows, shape.arity)
    assert (
        proofs_spy.call_args.args[0]
        .filter(F.size("members") > shape.block_size)
        .isEmpty()
    )


def test_query_matches_reference_manifest(spark, sample):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in stored(sample, "documents")
    ]
    assert collect_manifest_entries(
        document_manifest(spark, sample)
    ) == reference_manifest(rows)


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    row = (1, "web", "en", 1, "x")
    leaf = reference_leaf_hash(row)
    assert collect_manifest_entries(
        merkle.build_manifest(table(spark, COLUMNS, [row]))
    ) == {(1, "web", leaf, 0, leaf, leaf, ()): 1}
    assert not collect_manifest_entries(
        merkle.build_manifest(table(spark, COLUMNS, []))
    )


def test_audit_flags_only_modified_texts(spark):
    text_pairs = [
        ("Same", "Same"),
        ("Case", "case"),
        (None, ""),
        ("", None),
        (None, None),
    ] * 4
    rows = [(n, f"s{n % 2}", "en", 0, *pair) for n, pair in enumerate(text_pairs)]
    audit_rows = merkle.audit_texts(
        table(spark, f"{COLUMNS}, copy string", rows), "copy"
    ).collect()
    assert len(audit_rows) == len(rows)
    for entry in audit_rows:
        *fields, text, copy = rows[entry.doc_id]
        node = reference_leaf_hash((*fields, copy))
        for before, after in entry.witness:
            node = digest(before + node + after)
        assert (entry.leaf, entry.folded_root, entry.verified) == (
            reference_leaf_hash((*fields, text)),
            node,
            text == copy,
        )


def test_persisted_manifest_verifies_rows_and_extends_without_original_texts(
    spark, rows, tmp_path
):
    existing_rows, new_rows = rows[::2], rows[1::2]
    merkle.build_manifest(table(spark, COLUMNS, existing_rows)).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")

    tampered_row = (*existing_rows[1][:-1], "forged")
    tampered_manifest_df = manifest_df.replace(
        reference_leaf_hash(existing_rows[1]), reference_leaf_hash(tampered_row), "leaf"
    )
    verification_df = merkle.verify_documents(
        table(spark, COLUMNS, [existing_rows[0], existing_rows[0], tampered_row]),
        tampered_manifest_df,
        manifest_df.first().root,
    )
    assert collect_multiset(verification_df, "doc_id", "verified") == {
        (existing_rows[0][0], True): 2,
        (tampered_row[0], False): 1,
    }

    new_leaves_df = table(spark, COLUMNS, new_rows).select(
        "doc_id", "source", merkle.leaf_hash().alias("leaf")
    )
    extended_df = merkle.attach_witnesses(
        with_conflicting_columns(
            manifest_df.unionByName(new_leaves_df, allowMissingColumns=True)
        )
    )
    assert (
        collect_manifest_entries(extended_df) == reference_manifest(rows)
        and "a.b" in extended_df.columns
    )
