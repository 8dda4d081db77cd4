import itertools
from collections import Counter
from random import Random
from unittest.mock import DEFAULT, patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    collect_multiset,
    min_component_ids,
    stored,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import near_duplicates, queries
from tillhouse.llm.minhash import LSHForest, parity_bitmaps
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_clusters(rows: list[tuple], forest: LSHForest) -> Counter:
    def build_shingles(words: list[bytes]) -> set:
        size = forest.shingle_words
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        } - {()}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < forest.min_percent * max(
            len(left), len(right), 1
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= forest.min_percent * (len(left) + len(right) - overlap)

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingles(split_lowercase_words(text)) for _, text in rows]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges)
        )
    )


def generate_random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_random_words(rng, num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def generate_edge_case_texts() -> list[str]:
    """Generate texts that exercise the similarity threshold.

    Includes edited copies above and below the threshold, a chain of successive edits, and texts that share a passage
    but are mostly not near-duplicates.
    """
    rng = Random(15)
    original = generate_random_words(rng, 150)
    passage = generate_random_words(rng, 100)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(250)),
    ]
    texts += itertools.accumulate(
        range(25),
        lambda previous, _: apply_random_edits(rng, previous, 2),
        initial=generate_random_words(rng, 120),
    )
    texts += [
        passage + generate_random_words(rng, rng.randint(6, 50)) for _ in range(150)
    ]
    texts += [apply_random_edits(rng, words, 1) for words in texts[-40:]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("forest", "batch_rows"), [(LSHForest(), "10000"), (LSHForest(3, 85), "37")]
)
def test_clusters_match_brute_force(spark, settings, forest, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rows = list(
        enumerate(
            [
                *generate_edge_case_texts(),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "X",
                "a b",
                "A\tB",
                "b a",
                "a a a a a a a",
                "a a a a a",
            ]
        )
    )
    rows += [
        rows[0],
        rows[-1],
        (None, rows[1][1]),
        (None, "no id"),
        (None, "NO ID"),
        (2, "shares an id"),
    ]
    clusters_df = find_near_duplicates(
        with_conflicting_columns(table(spark, "doc_id long, text string", rows)), forest
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(rows, forest)


def test_clusters_are_independent_of_initial_candidates_and_tile_size(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4096)
    rows = list(enumerate(generate_edge_case_texts()))
    original_candidates_fn = near_duplicates._first_candidates
    with patch.object(
        near_duplicates,
        "_first_candidates",
        lambda *args: original_candidates_fn(*args).limit(0),
    ):
        clusters_df = find_near_duplicates(
            table(spark, "doc_id long, text string", rows)
        )
    assert collect_multiset(clusters_df) == brute_force_clusters(rows, LSHForest())


def test_large_cluster_needs_few_comparisons_per_document(spark):
    rng = Random(16)
    original = generate_random_words(rng, 100)
    texts = [
        " ".join(apply_random_edits(rng, original, num_edits))
        for num_edits in [0] * 1000 + [2] * 2000
    ]
    with patch.object(
        near_duplicates, "_confirmed", wraps=near_duplicates._confirmed
    ) as confirm_spy:
        assert collect_multiset(
            find_near_duplicates(documents(spark, texts)), "component_id"
        ) == {(0,): 3000}
    assert sum(call.args[0].count() for call in confirm_spy.call_args_list) < 5 * 2000


def test_templated_texts_are_prefiltered_without_shingle_sets(spark):
    rng = Random(26)
    template = generate_random_words(rng, 200)
    slots = np.random.default_rng(0).integers(3, size=(3000, 25))
    texts = [
        " ".join(
            f"{w}-{doc_slots[n // 8]}" if n % 8 == 4 else w
            for n, w in enumerate(template)
        )
        for doc_slots in slots
    ]
    input_counts = []
    with patch.object(
        near_duplicates, "map_tiles", wraps=near_duplicates.map_tiles
    ) as map_tiles_spy:
        map_tiles_spy.side_effect = (
            lambda df, *_: input_counts.append(df.count()) or DEFAULT
        )
        actual = collect_multiset(
            find_near_duplicates(documents(spark, texts), LSHForest(3, 85)),
            "doc_id",
            "component_id",
        )
    # Each differing slot removes three of the 198 shingles from the intersection.
    edges = np.argwhere(sum(column[:, None] != column for column in slots.T) <= 5)
    assert (
        actual == Counter(enumerate(min_component_ids(range(3000), edges)))
        and len(edges) > 3000
    )
    bitmap_count, set_count = input_counts
    print(f"{bitmap_count} bitmaps and {set_count} sets went to tiles")
    assert set_count < len(texts) < bitmap_count


def test_prefilter_has_no_false_negatives_for_any_bitmap_width():
    rng = Random(27)
    forest = LSHForest(min_percent=80)
    for _ in range(200):
        hash_pool = [
            rng.getrandbits(64) - 2**63 for _ in range(rng.choice([5, 40, 72]))
        ]
        shingle_sets = [
            set(rng.sample(hash_pool, rng.randint(len(hash_pool) // 2, len(hash_pool))))
            for _ in range(5)
        ]
        columns = {
            "component": [{"id": n} for n in range(5)],
            "size": list(map(len, shingle_sets)),
        }
        candidates = forest.screen(
            pa.record_batch(
                columns | {"bitmap": parity_bitmaps(pa.array(map(list, shingle_sets)))}
            )
        )
        pairs = itertools.permutations(enumerate(shingle_sets), 2)
        similar_ids = {
            n
            for (n, left), (_, right) in pairs
            if 100 * len(left & right) >= 80 * len(left | right)
        }
        assert similar_ids <= {
            component["id"] for component in candidates["component"].to_pylist()
        }


def test_root_collision_rate_matches_lsh_probability():
    rng = Random(17)
    forest = LSHForest(shingle_words=1)
    texts = [
        " ".join(part)
        for words in (generate_random_words(rng, 100) for _ in range(400))
        for part in (words[:90], words[10:])
    ]
    roots = (
        forest.sketch(pa.array(texts))["places"]
        .flatten()
        .field("root")
        .to_numpy()
        .reshape(-1, 2, forest.trees)
    )
    assert np.mean(roots[:, 0] == roots[:, 1]) == pytest.approx(
        0.8**forest.root_labels, abs=0.02
    )
    assert (roots[:, 0] == roots[:, 1]).any(axis=1).all()


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    rng = Random(18)
    prefix, suffix, other_suffix = (
        " ".join(generate_random_words(rng, 70_000)) for _ in range(3)
    )
    expected_rows = [
        (1, "a b"),
        (3, f"{prefix} {suffix}"),
        (5, f"{prefix} {other_suffix}"),
        (6, None),
        (6, None),
        (7, ""),
        (None, "c"),
    ]
    duplicate_rows = [
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a  b"),
        (4, f"new {prefix} {suffix}"),
    ]
    input_df, expected_df = (
        with_conflicting_columns(table(spark, "doc_id long, text string", rows))
        for rows in (expected_rows + duplicate_rows, expected_rows)
    )
    assert collect_multiset(drop_near_duplicates(input_df)) == collect_multiset(
        expected_df
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    assert collect_multiset(
        queries.near_duplicate_groups(spark, sample)
    ) == brute_force_clusters(rows, LSHForest(3, 85))
