"""Compute exact phrase counts and rank collocations by association score.

The counts are the leaf totals of the corpus's word-level suffix tree, truncated at the maximum phrase length. The tree
is partitioned vertically, as in ERA (Mansour et al., 2011). A prefix whose suffixes exceed a task's memory budget is
extended by one word and recounted, so very frequent words or bigrams do not cause skew. Prefixes that fit are packed
into groups, and each group's subtrees are built independently by a single task. As a result, rare phrases, which are
the majority, are never materialized as rows.

Hashes are used only for partitioning. Phrases are compared by their words, so collisions do not affect the counts.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import from_utf8, make_list_array, slice_texts, to_utf8
from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.suffix_trees import SuffixTree, concat_strings
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.scratch import materialize

NO_LANGUAGE = "und"
# Estimated memory per suffix of typical words while its subtree is being built.
SUFFIX_BYTES = 256
# Bounds the size of the partitioning sent to every task. Groups exceed their memory budget only beyond this limit.
MAX_GROUPS = 1 << 20
# There are too many prefixes to list individually, so they are assigned to groups by hash bucket (cell).
CELLS_PER_GROUP = 8
# Maximum groups a task builds sequentially. Larger corpora use more tasks than `spark.sql.shuffle.partitions`.
GROUPS_PER_TASK = 16
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PhraseConfig:
    max_words: int = 3
    min_count: int = 10
    # A phrase is a fragment if a longer phrase containing it has at least this percentage of its occurrences.
    fragment_percent: int = 50
    # Per-task memory budget for a group's subtrees. Affects the execution plan, never the result.
    memory_bytes: int = 256 << 20

    def __post_init__(self):
        if self.max_words < 2:
            raise ValueError("A phrase has at least two words.")


@dataclass(frozen=True)
class _Partitioning:
    """Partitioning for one prefix length: hashes of the `extended` prefixes, and a cell-to-group map for the rest."""

    extended: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(
        cls, prefixes: DataFrame, max_suffixes: int, suffixes_per_group: int, cells: int
    ) -> "_Partitioning":
        """Extend prefixes that exceed `max_suffixes`, and pack the rest into groups of about `suffixes_per_group`."""
        too_large = F.col("count") > max_suffixes
        hash_or_cell = F.when(too_large, F.col("hash")).otherwise(F.col("hash") % cells)
        sizes = prefixes.groupBy(too_large, hash_or_cell).agg(F.sum("count")).toArrow()
        is_extended, keys, counts = (column.to_numpy() for column in sizes.columns)
        cell_sizes = np.bincount(keys[~is_extended], counts[~is_extended], cells)
        return cls(
            keys[is_extended],
            ((np.cumsum(cell_sizes) - cell_sizes) // suffixes_per_group).astype(
                np.int32
            ),
        )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _per_slice(
    texts: DataFrame,
    depth: int,
    emit: Callable[[SuffixTree], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Build a suffix tree for each slice of the texts and pass it to `emit`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in slice_texts(batch["text"], SLICE_BYTES):
                yield from emit(
                    SuffixTree.of_texts(
                        batch["lang"].slice(offset, len(chunk)), chunk, depth
                    )
                )
                offset += len(chunk)

    return texts.mapInArrow(process_batches, columns)


def _build_phrase_batch(
    tree: SuffixTree, level: int, nodes: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    languages, phrases = tree.spell(level, nodes)
    columns = {
        "lang": tree.languages.take(languages).cast("string"),
        "phrase": phrases.cast("string"),
    }
    return pa.record_batch(
        columns | {name: node_values[nodes] for name, node_values in values.items()}
    )


def _count_prefixes(texts: DataFrame, partitionings: list[_Partitioning]) -> DataFrame:
    """Return `(lang, phrase, hash, count)` for each extended prefix plus its next word (all words on the first pass)."""

    def emit(tree: SuffixTree) -> Iterator[pa.RecordBatch]:
        hashes = tree.hashes()
        is_extended = np.ones(len(tree.languages), bool)
        for level, level_hashes, partitioning in zip(
            tree.levels, hashes, partitionings
        ):
            is_extended = is_extended[level.parents] & np.isin(
                level_hashes, partitioning.extended
            )
        nodes = np.flatnonzero(is_extended[tree.levels[-1].parents])
        yield _build_phrase_batch(
            tree,
            len(partitionings),
            nodes,
            hash=hashes[-1],
            count=tree.levels[-1].leaves,
        )

    partial_counts = _per_slice(
        texts,
        len(partitionings) + 1,
        emit,
        "lang string, phrase string, hash long, count long",
    )
    return materialize(
        partial_counts.groupBy("lang", "phrase", "hash").agg(
            F.sum("count").alias("count")
        ),
        "prefixes",
    )


def _serialize_suffixes(
    tree: SuffixTree, level: int, nodes: np.ndarray, groups: np.ndarray
) -> pa.RecordBatch:
    """Serialize the suffixes ending at `nodes` as newline-delimited text, with one row per group and language."""
    nodes = nodes[np.argsort(groups[nodes], kind="stable")]
    languages, phrases = tree.spell(level, nodes)
    row_starts = np.flatnonzero(
        np.diff(groups[nodes], prepend=-1) | np.diff(languages, prepend=-1)
    )
    row_bounds, (data, offsets) = np.append(row_starts, len(nodes)), to_utf8(
        concat_strings(phrases, "", separator="\n")
    )
    return pa.record_batch(
        {
            "group": groups[nodes[row_starts]],
            "lang": tree.languages.take(languages[row_starts]).cast("string"),
            "lines": from_utf8(data, offsets[row_bounds]).cast("string"),
            "counts": make_list_array(
                tree.levels[level].leaves[nodes].astype(np.int32), row_bounds
            ),
        }
    )


def _count_subtrees(
    texts: DataFrame, partitionings: list[_Partitioning], config: PhraseConfig
) -> DataFrame:
    """Return `(lang, phrase, count)` for the frequent phrases under the prefixes that were not extended.

    A group id encodes the level of its prefixes as `group % depth`. Groups are roughly equal in size, so they are
    assigned to tasks round-robin; hash partitioning would leave some tasks idle and give others several groups.
    """
    depth = config.max_words

    def partition_suffixes(tree: SuffixTree) -> Iterator[pa.RecordBatch]:
        groups = np.full(len(tree.languages), -1)
        for level_idx, (level, hashes) in enumerate(zip(tree.levels, tree.hashes())):
            groups = groups[level.parents]
            yield _serialize_suffixes(
                tree,
                level_idx,
                np.flatnonzero((groups >= 0) & (level.leaves > 0)),
                groups,
            )
            if level_idx < len(partitionings):
                partitioning = partitionings[level_idx]
                unassigned = np.flatnonzero(groups < 0)
                roots = unassigned[~np.isin(hashes[unassigned], partitioning.extended)]
                groups[roots] = (
                    partitioning.groups[hashes[roots] % len(partitioning.groups)]
                    * depth
                    + level_idx
                )

    def count_group_phrases(suffixes: pa.Table) -> pa.Table:
        languages, lines, counts = (
            suffixes[name].combine_chunks() for name in ("lang", "lines", "counts")
        )
        tree = SuffixTree.of_lines(languages, lines, counts.flatten().to_numpy(), depth)
        return pa.Table.from_batches(
            _build_phrase_batch(
                tree, level, np.flatnonzero(totals >= config.min_count), count=totals
            )
            for level, totals in enumerate(tree.totals())
            if level > suffixes["group"][0].as_py() % depth
        )

    suffixes = _per_slice(
        texts,
        depth,
        partition_suffixes,
        "group long, lang string, lines string, counts array<int>",
    )
    *level_offsets, n_groups = np.cumsum(
        [0, *(p.groups[-1] + 1 for p in partitionings)]
    ).tolist()
    n_tasks = max(_get_shuffle_partitions(texts), -(-n_groups // GROUPS_PER_TASK))
    group_idx = F.get(F.lit(level_offsets), F.expr(f"int(group % {depth})")) + F.expr(
        f"group DIV {depth}"
    )
    partitioned = suffixes.withColumn(
        "task", (group_idx % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "group").applyInArrow(
        count_group_phrases, "lang string, phrase string, count long"
    )


def count_phrases(
    documents: DataFrame, config: PhraseConfig = PhraseConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return phrase counts as `(lang, phrase, count)` and total words per language as `(lang, n)`.

    Phrases of up to `max_words` words that occur at least `min_count` times are included. Texts are lowercased (A-Z
    only), split into segments on `.,;:!?` and line breaks, and then into words on spaces and tabs. A phrase never
    crosses a segment boundary, and its occurrences may overlap. A null `lang` is treated as `und` and a null text as
    empty. Duplicate rows are each counted, and other columns are ignored.
    """
    language = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    )
    texts = documents.select(language.alias("lang"), sanitize_text().alias("text"))
    prefixes = [_count_prefixes(texts, [])]
    n_words = prefixes[0].agg(F.sum("count")).first()[0] or 0

    # A group fills up to half the budget and can overshoot by one cell, so a single prefix may use the other half.
    max_suffixes = max(
        config.memory_bytes // SUFFIX_BYTES // 2, n_words // MAX_GROUPS, 1
    )
    suffixes_per_group = min(
        max_suffixes, n_words // _get_shuffle_partitions(texts) + 1
    )
    cells = CELLS_PER_GROUP * (n_words // suffixes_per_group + 1)
    partitionings = []
    while len(partitionings) < min(len(prefixes), config.max_words - 1):
        partitionings.append(
            _Partitioning.of(prefixes[-1], max_suffixes, suffixes_per_group, cells)
        )
        if len(partitionings[-1].extended):
            prefixes.append(_count_prefixes(texts, list(partitionings)))

    frequent = (
        df.filter(F.col("count") >= config.min_count).drop("hash") for df in prefixes
    )
    counts = materialize(
        functools.reduce(
            DataFrame.union, frequent, _count_subtrees(texts, partitionings, config)
        ),
        "phrases",
    )
    return counts, materialize(
        prefixes[0].groupBy("lang").agg(F.sum("count").alias("n")), "language-sizes"
    )


def score_phrases(
    counts: DataFrame, config: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Return `(lang, phrase, a, l, r, score)` for the multi-word phrases in `counts`, excluding fragments.

    `a` is the phrase count, and `l` and `r` are the counts of its left and right parts at a split point. The score is
    the exact floor of 1,000,000 * a * a / (l * r) at the lowest-scoring split point. Ties go to the first split point.
    """
    multiword = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang", "phrase AS whole", "count AS a", "size(split(phrase, ' ')) AS size"
    )
    parts = multiword.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    ).selectExpr("*", "explode(array(cut, cut - size)) AS taken")
    parts = parts.selectExpr("*", "substring_index(whole, ' ', taken) AS phrase")
    scored = (
        skew_join(parts, counts, ["lang", "phrase"], ["whole"])
        .groupBy("lang", "whole", "a", "cut")
        .agg(
            F.expr("max(IF(taken > 0, count, 0)) AS l"),
            F.expr("max(IF(taken < 0, count, 0)) AS r"),
        )
        .selectExpr(
            "*",
            "(CAST(a AS decimal(38)) * a * 1000000) DIV (CAST(l AS decimal(38)) * r) AS score",
        )
        .selectExpr("lang", "whole AS phrase", "struct(score, cut, a, l, r) AS own")
    )
    # The most frequent phrase containing another is one word longer, so the shorter one appears among its parts.
    containing_counts = parts.selectExpr("lang", "phrase", "a AS holder")
    phrases = scored.unionByName(containing_counts, allowMissingColumns=True).groupBy(
        "lang", "phrase"
    )
    return (
        phrases.agg(F.min("own").alias("own"), F.max("holder").alias("holder"))
        .filter(
            f"own IS NOT NULL AND (100 * holder >= {config.fragment_percent} * own.a) IS NOT TRUE"
        )
        .select("lang", "phrase", "own.a", "own.l", "own.r", "own.score")
    )


def mine_collocations(
    documents: DataFrame, config: PhraseConfig = PhraseConfig(), top: int | None = None
) -> DataFrame:
    """Return `(lang, rank, phrase, a, l, r, n, score)` for the `top` collocations per language, or all if None.

    See `count_phrases` and `score_phrases` for the column definitions. Ranks start at 1 and are ordered by descending
    score, descending count, then the phrase's UTF-8 bytes. Empty input or a language with no frequent phrases produces
    no rows.
    """
    counts, word_totals = count_phrases(documents, config)
    ordering = OrderingSpec(("lang",), ("-score", "-a", "phrase"))
    ranked = ordering.scan(
        ordering.sliced(score_phrases(counts, config)), {"rank": "1"}
    )
    top_ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return skew_join(top_ranked, word_totals, ["lang"], ["phrase"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
