"""Exact Jaccard similarity join on word sets: find each query's best candidate without comparing all pairs.

Uses prefix and positional filtering (Bayardo et al. 2007, Xiao et al. 2008): with words sorted rarest first, similar
sets must overlap in their prefixes, and the position of the first overlap bounds their similarity. Four optimizations
prevent a quadratic join on large product families, whose titles share most of their words:

- Sets are joined on their first *two* shared words, so a moderately rare word does not create a large bucket.
- Each query is first compared with one representative per bucket. A bucket is expanded only if its upper bound beats
  the best match among the representatives.
- Sets that differ only in words absent from the other side are equivalent, and are deduplicated.
- Oversized buckets of short sets, caused by titles with only common words, are not expanded. Their sets are joined on
  all sufficiently large subsets instead, with one representative candidate per subset and set size.

Spark estimates the size of exploded rows from their source, so joins on them use merge hints to prevent broadcasting.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import first_per_key
from tillhouse.scratch import materialize

# Longer queries are joined on single words, since the number of word pairs grows quadratically with length.
MAX_PAIRED_SIZE = 24
# Above MAX_OPENED_MEMBERS, expanding a bucket costs more than enumerating subsets of up to MAX_SUBSET_SIZE words.
MAX_OPENED_MEMBERS, MAX_SUBSET_SIZE = 64, 13

_PROFILE = ["marketplace", "size", "shared"]
_BUCKET = ["signature", "marketplace", "their_size", "their_reach"]
_THEIRS = {
    "id": "their_id",
    "label": "match",
    "size": "their_size",
    "shared": "their_shared",
    "reach": "their_reach",
}


def _jaccard_sql(overlap: str) -> str:
    return f"{overlap} / (size + their_size - {overlap})"


def _build_set_profiles(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's `size` and `shared` words (those used by both sides in its marketplace), rarest first."""
    sets = queries.selectExpr("*", "true AS is_query").unionByName(
        candidates.selectExpr("*", "false AS is_query")
    )
    tokens = sets.selectExpr("*", "size(words) AS size").selectExpr(
        "* EXCEPT (words)", "explode_outer(words) AS word"
    )
    vocabulary = (
        tokens.groupBy("marketplace", "word")
        .agg(
            *aliased_columns(
                frequency="count_if(NOT is_query)", is_asked="bool_or(is_query)"
            )
        )
        .filter("is_asked AND frequency > 0")
    )
    return (
        look_up(tokens.hint("merge"), vocabulary, ["word", "marketplace"], "inner")
        .groupBy("id", "is_query", "marketplace", "label", "size")
        .agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(frequency, word))).word"
            )
        )
        .filter(
            f"size(shared) * {threshold.denominator} >= size * {threshold.numerator}"
        )
    )


def _signatures(
    sets: DataFrame, threshold: Fraction, paired: str, single: str
) -> DataFrame:
    """Generate prefix signatures: hashes of the words or word pairs that could be the first overlap with a similar set.

    `reach` is an upper bound on the resulting overlap. `paired` and `single` are SQL conditions that select which sets
    get word-pair and single-word signatures.
    """
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    signature_template = "struct(xxhash64({}) AS signature, size(shared) - i AS reach)"
    prefix_positions = f"sequence(0, int(size(shared) - {min_overlap}))"
    singles = (
        f"transform({prefix_positions}, i -> {signature_template.format('shared[i]')})"
    )
    pair_signature = signature_template.format("earlier, get(shared, i + 1)")
    pairs = f"transform({prefix_positions}, i -> transform(slice(shared, 1, i + 1), earlier -> {pair_signature}))"
    signatures = f"concat(IF({single}, {singles}, array()), IF({paired}, flatten({pairs}), array()))"
    return sets.selectExpr("* EXCEPT (shared)", f"inline({signatures})")


def _best(pairs: DataFrame, asked: DataFrame, offered: DataFrame) -> DataFrame:
    """Compute the exact similarity of each distinct `(id, their_id)` pair and keep the best match per query."""
    candidates = offered.drop("marketplace").withColumnsRenamed(_THEIRS)
    similarity = (
        f"{_jaccard_sql('size(array_intersect(shared, their_shared))')} AS similarity"
    )
    joined = (
        pairs.select("id", "their_id")
        .distinct()
        .join(asked, "id")
        .join(candidates, "their_id")
    )
    scores = joined.selectExpr("id", "their_id", "match", similarity)
    return first_per_key(scores, ["id"], ["similarity DESC", "match"])


def _best_pairs_by_subset(
    asked: DataFrame, offered: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the most similar `(id, their_id)` pair per query, scored by the pair's largest common subset."""

    def explode_subsets(sets: DataFrame) -> DataFrame:
        return (
            sets.selectExpr(
                "*", "explode(sequence(1, shiftleft(1, size(shared)) - 1)) AS mask"
            )
            .filter(
                f"bit_count(mask) * {threshold.denominator} >= size * {threshold.numerator}"
            )
            .selectExpr(
                "* EXCEPT (shared)",
                "xxhash64(filter(shared, (word, i) -> bit_get(mask, i) = 1)) AS subset",
            )
        )

    subset_groups = (
        explode_subsets(offered)
        .withColumnsRenamed(_THEIRS)
        .groupBy("subset", "marketplace", "their_size")
    )
    representatives = subset_groups.agg(
        *aliased_columns(head="min(struct(match, their_id))")
    )
    joined = look_up(
        explode_subsets(asked).hint("merge"),
        representatives,
        ["subset", "marketplace"],
        "inner",
    )
    return first_per_key(
        joined, ["id"], [f"{_jaccard_sql('bit_count(mask)')} DESC", "head"]
    ).select("id", "head.their_id")


def _search_matches(
    asked: DataFrame, offered: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `id`, `match` and `similarity` for each distinct query with a candidate that meets the threshold."""
    # Sets of up to `max_short_size` words can match on a single shared word. Candidates are indexed under every
    # signature type that a similar query could use.
    max_short_size = int(1 / threshold)
    uses_word_pairs = f"size BETWEEN {max_short_size + 1} AND {MAX_PAIRED_SIZE}"
    probes = _signatures(
        asked, threshold, paired=uses_word_pairs, single=f"NOT {uses_word_pairs}"
    )
    postings = _signatures(
        offered,
        threshold,
        paired=f"size <= {int(MAX_PAIRED_SIZE / threshold)}",
        single=f"size <= {int(max_short_size / threshold)} OR size > {int(MAX_PAIRED_SIZE * threshold)}",
    ).withColumnsRenamed(_THEIRS)

    buckets = postings.groupBy(*_BUCKET).agg(
        *aliased_columns(members="count(*)", head="min(struct(match, their_id))")
    )
    representatives = materialize(
        look_up(probes.hint("merge"), buckets, ["signature", "marketplace"], "inner")
        .selectExpr(
            "id",
            "size",
            *_BUCKET,
            "members",
            "head.*",
            f"{_jaccard_sql('least(reach, their_reach)')} AS bound",
        )
        .filter(f"bound >= {float(threshold)}D"),
        "bucket-heads",
    )
    initial_matches = materialize(_best(representatives, asked, offered), "best-heads")
    is_crowded = f"members > {MAX_OPENED_MEMBERS} AND greatest(size, their_size) <= {MAX_SUBSET_SIZE} AS is_crowded"
    unpruned_buckets = materialize(
        representatives.join(
            initial_matches.selectExpr("id", "struct(-similarity, match) AS best"), "id"
        )
        .filter("members > 1 AND struct(-bound, match) < best")
        .selectExpr("id", *_BUCKET, is_crowded),
        "promising-buckets",
    )
    expanded = unpruned_buckets.filter("NOT is_crowded").join(
        postings.hint("merge"), _BUCKET
    )
    candidate_pairs = expanded.unionByName(initial_matches, allowMissingColumns=True)
    oversized = unpruned_buckets.filter("is_crowded")
    if not oversized.isEmpty():
        member_ids = look_up(
            postings, oversized.select(*_BUCKET).distinct(), _BUCKET, "left_semi"
        ).selectExpr("their_id id")
        subset_pairs = _best_pairs_by_subset(
            asked.join(oversized, "id", "left_semi"),
            offered.join(member_ids, "id", "left_semi"),
            threshold,
        )
        candidate_pairs = candidate_pairs.unionByName(
            subset_pairs, allowMissingColumns=True
        )
    return _best(candidate_pairs, asked, offered).filter(
        f"similarity >= {float(threshold)}D"
    )


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `marketplace`, `label`, `match` and `similarity` for each query whose best match meets the threshold.

    Both inputs need a unique `id`, a `marketplace`, a `label` and distinct `words`. `match` is the label of the most
    similar candidate in the same marketplace. Ties go to the smallest label.
    """
    profiles = materialize(
        _build_set_profiles(queries, candidates, threshold), "word-sets"
    )
    deduplicated = profiles.groupBy("is_query", *_PROFILE).agg(
        *aliased_columns(id="min(id)", label="min(label)")
    )
    deduplicated = materialize(deduplicated, "distinct-word-sets")
    query_sets = deduplicated.filter("is_query").select("id", *_PROFILE)
    best_matches = _search_matches(
        query_sets, deduplicated.filter("NOT is_query").drop("is_query"), threshold
    ).join(query_sets, "id")
    matched_queries = look_up(
        profiles.filter("is_query"), best_matches, _PROFILE, "inner"
    )
    return matched_queries.select("marketplace", "label", "match", "similarity")
