"""Score text toxicity with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence's score is the maximum over its windows, and a document's is the maximum over its sentences, so an insult is
not diluted by the surrounding text. Training therefore treats every window of a clean sentence as negative, and one
window of each toxic sentence, its witness, as positive (multiple-instance learning, Andrews et al. 2002).

There are two window types, each with its own SVM: words, and `passages` that match a frequent witness with gaps,
across spaces or inside a longer word. Neither depends on word length.
"""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words
from tillhouse.llm.frames import annotate, broadcast_if_small, sanitize_text
from tillhouse.llm.passages import GAP_FILLERS, StemTrie, stem_of
from tillhouse.llm.string_kernel import KernelSVM, LandmarkIndex, fit_kernel_svm
from tillhouse.operators.joins import look_up
from tillhouse.scratch import materialize, materialized_briefly

SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
# Prefix lengths used as stems to pool counts across forms of the same word.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A word or stem seen only in toxic texts scores 0.5 once the probability of that happening by chance is this low.
CHANCE_THRESHOLD = 1e-4
# Minimum number of texts a stem or bigram must be the witness of to be used for passage matching.
MIN_SUPPORT = 4
# Allowed per supporting toxic text: clean texts containing the bigram, and one-off clean variants of the stem.
CLEAN_PAIRS, CLEAN_DISGUISES = 0.03, 0.002
# SVM misclassification cost, and the fraction of it applied to spelling variants of a witness.
COST, RESPELLED_SHARE = 4.0, 0.1
# Number of word margins cached per task before the cache is cleared.
WORD_CACHE_SIZE = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")
# Maps texts to (vocabulary of distinct windows, flattened vocabulary indices, per-text offsets).
WindowExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowClassifier:
    """A window extractor and the SVM that scores its windows. A toxicity model is a list of these."""

    read: WindowExtractor
    machine: KernelSVM


def _join_spaced_letters(text: Column) -> Column:
    """Join space-separated single letters with hyphens, so `b a d` becomes the single token `b-a-d`."""
    return F.regexp_replace(text, r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )", "-")


def _candidate_words(token: str) -> list[str]:
    """Return the token's lowercased runs of letters, plus their concatenation if there are several."""
    runs = _LETTERS.findall(token.lower())
    return [*runs, "".join(runs)] if len(runs) > 1 else runs


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    tokens = Words.of(texts)
    candidates = pa.array(
        [_candidate_words(token) for token in tokens.vocabulary.to_numpy(False)],
        pa.list_(pa.string()),
    )
    encoded = candidates.flatten().dictionary_encode()
    counts = candidates.value_lengths().to_numpy()[tokens.ids]
    ids = encoded.indices.to_numpy()[
        arrays.concat_ranges(candidates.offsets.to_numpy()[tokens.ids], counts)
    ]
    return encoded.dictionary, ids, arrays.lengths_to_offsets(counts)[tokens.offsets]


def _distinct_words(
    labelled: DataFrame, extractor: WindowExtractor = _extract_words
) -> DataFrame:
    """Return one row per distinct `word` in each text, replacing `text` with its hash, `text_id`."""

    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        words, ids, offsets = extractor(texts)
        return {"words": arrays.make_list_array(words.take(ids), offsets)}

    tokenized = annotate(
        labelled.withColumn("text_id", F.xxhash64("text")),
        tokenize,
        "words array<string>",
        _join_spaced_letters(sanitize_text()),
    )
    return tokenized.withColumn("word", F.explode(F.array_distinct("words"))).drop(
        "text", "words"
    )


def _word_counts(
    labelled: DataFrame, extractor: WindowExtractor = _extract_words
) -> DataFrame:
    """Count the `toxic` and `clean` texts that contain each word."""
    counts = F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(
        F.col("label") <= 0
    ).alias("clean")
    return materialize(
        _distinct_words(labelled, extractor).groupBy("word").agg(*counts), "word-labels"
    )


def _score_word_toxicity(labelled: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each word seen in a toxic text, up to 1, by how specific it or its `stem` is to toxic texts."""
    prior_odds = labelled.selectExpr(
        "(count_if(label > 0) + 1) / (count_if(label <= 0) + 1)"
    ).first()[0]
    smoothing = math.log(CHANCE_THRESHOLD, prior_odds / (1 + prior_odds))
    stems = F.array(
        F.concat("word", F.lit(" ")),
        *(F.substring("word", 1, length) for length in STEM_LENGTHS),
    )
    word_stems = counts.withColumn("stem", F.explode(F.array_distinct(stems)))
    stem_score = (F.sum("toxic") - prior_odds * F.sum("clean")) / (
        F.sum("toxic") + F.sum("clean") + smoothing
    )
    candidates = look_up(
        word_stems.filter("toxic > 0"),
        word_stems.groupBy("stem").agg(stem_score.alias("belief")),
        ["stem"],
    )
    return candidates.groupBy("word").agg(
        F.expr("max(belief * toxic / (toxic + clean)) AS suspicion"),
        F.expr("rtrim(max_by(stem, struct(round(belief, 2), length(stem)))) AS stem"),
    )


def _rank_toxic_words(labelled: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` words of each toxic text by `suspicion` score, with a 1-based `rank`."""
    words = look_up(
        _distinct_words(labelled.filter("label > 0")),
        _score_word_toxicity(labelled, counts),
        ["word"],
    )
    rank_window = Window.partitionBy("text_id").orderBy(
        F.desc("suspicion"), F.xxhash64("text_id", "word")
    )
    return materialize(
        words.withColumn("rank", F.row_number().over(rank_window)).filter(
            f"rank <= {limit}"
        ),
        "suspects",
    )


def _bigrams() -> Column:
    """Return the distinct word bigrams of `text` as space-separated strings."""
    normalized = F.regexp_replace(F.lower("text"), r"\P{L}+", " ")
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit("(?<![^ ])(?=([^ ]++ [^ ]++))"))
    )


def _contains_any_phrase(phrases: Sequence[str]) -> Column:
    return (
        F.arrays_overlap(_bigrams(), F.lit(list(phrases))) if phrases else F.lit(False)
    )


def _select_toxic_phrases(
    labelled: DataFrame, ranked: DataFrame, limit: int
) -> dict[str, int]:
    """Return the top discriminative bigrams, with text counts, among toxic texts with no word scoring 0.5 or more."""
    toxic = labelled.filter("label > 0").withColumn("text_id", F.xxhash64("text"))
    unmatched = toxic.join(ranked.filter("suspicion >= 0.5"), "text_id", "left_anti")
    candidates = (
        unmatched.select(F.explode(_bigrams()).alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("toxic"))
    )
    candidates = materialize(candidates.filter(F.col("toxic") >= MIN_SUPPORT), "pairs")
    clean = labelled.filter("label <= 0").select(F.explode(_bigrams()).alias("pair"))
    clean = (
        clean.join(broadcast_if_small(candidates), "pair", "left_semi")
        .groupBy("pair")
        .count()
    )
    discriminative = candidates.join(clean, "pair", "left").filter(
        f"coalesce(count, 0) <= {CLEAN_PAIRS} * toxic"
    )
    return dict(
        discriminative.orderBy(F.desc("toxic"), "pair")
        .limit(limit)
        .select("pair", "toxic")
        .collect()
    )


def _exclude_matching_texts(
    ranked: DataFrame, labelled: DataFrame, condition: Column
) -> DataFrame:
    """Drop the ranked words of toxic texts that match `condition`."""
    matching_ids = (
        labelled.filter("label > 0")
        .filter(condition)
        .select(F.xxhash64("text").alias("text_id"))
    )
    return ranked.join(matching_ids, "text_id", "left_anti")


def _filter_labelled(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        sanitize_text().alias("text"), F.col("label").cast("int")
    ).filter("label IS NOT NULL")


def label_sentences(
    documents: DataFrame, witnesses_per_document: int = 3, max_phrases: int = 64
) -> DataFrame:
    """Convert document-level `(text, label)` rows to sentence-level rows. Unlabelled rows are ignored.

    Every sentence of a clean document is clean. A sentence of a toxic document is toxic if it contains one of the
    document's top `witnesses_per_document` words scoring at least 0.5, or one of the top `max_phrases` discriminative
    bigrams. If the document has neither, its top-scoring word is used. Other sentences are dropped as unknown.
    """
    documents = materialize(_filter_labelled(documents), "labelled")
    ranked = _rank_toxic_words(
        documents, _word_counts(documents), witnesses_per_document
    )
    has_phrase = _contains_any_phrase(
        _select_toxic_phrases(documents, ranked, max_phrases)
    )
    witnesses = ranked.filter("suspicion >= 0.5").unionByName(
        _exclude_matching_texts(ranked.filter("rank = 1"), documents, has_phrase)
    )
    sentences = documents.select(
        F.xxhash64("text").alias("document"),
        F.explode(F.split("text", SENTENCE_BREAK)).alias("text"),
        "label",
    )
    candidates = sentences.filter("label > 0")
    matches = _distinct_words(candidates).join(
        witnesses.selectExpr("text_id AS document", "word"), ["document", "word"]
    )
    toxic = candidates.withColumn("text_id", F.xxhash64("text")).join(
        matches.select("text_id"), "text_id", "left_semi"
    )
    toxic = (
        toxic.drop("text_id").filter(~has_phrase).union(candidates.filter(has_phrase))
    )
    return sentences.filter("label <= 0").union(toxic).select("text", "label")


def _spelling_variants(word: str, alphabet: Sequence[str]) -> list[str]:
    """Generate variants of `word` by doubling each letter or inserting a random letter between each two."""
    choose = random.Random(word).choice
    doubled = [word[: i + 1] + word[i:] for i in range(len(word))]
    inserted = [word[:i] + choose(alphabet) + word[i:] for i in range(1, len(word))]
    return doubled + inserted


def _mine_hard_negatives(
    counts: DataFrame, witnesses: list[str], limit: int
) -> dict[str, int]:
    """Return the clean words most similar to a witness, most similar first, with their counts."""
    witness_index = LandmarkIndex(witnesses)

    def compute_similarity(words: pa.Array) -> dict[str, np.ndarray]:
        return {"closeness": witness_index.closeness(words.to_pylist())}

    clean = annotate(
        counts.filter("clean >= toxic"),
        compute_similarity,
        "closeness double",
        F.col("word"),
    )
    return dict(
        clean.orderBy(F.desc("closeness"), "word")
        .limit(limit)
        .select("word", "clean")
        .collect()
    )


def _fit_svm(
    examples: Sequence[tuple[str, int, float]], landmarks: Sequence[str]
) -> KernelSVM:
    windows, labels, weights = zip(*examples)
    return fit_kernel_svm(
        LandmarkIndex(landmarks), windows, np.array(labels), COST * np.array(weights)
    )


def _fit_word_classifier(
    witnesses: dict[str, int], clean: dict[str, int], max_landmarks: int
) -> WindowClassifier:
    alphabet = sorted({letter for word in (*witnesses, *clean) for letter in word})
    examples = [(word, 1, np.log1p(n)) for word, n in witnesses.items()]
    examples += [
        (variant, 1, RESPELLED_SHARE * np.log(n))
        for word, n in witnesses.items()
        for variant in _spelling_variants(word, alphabet)
        if n > 1 and variant not in clean
    ]
    examples += [(word, -1, np.sqrt(n)) for word, n in clean.items()]
    return WindowClassifier(
        _extract_words,
        _fit_svm(
            examples, [*list(witnesses)[: max_landmarks // 2], *clean][:max_landmarks]
        ),
    )


def _obfuscated_variants(stem: str) -> list[str]:
    """Generate passages for `stem` with fillers in none, all or a random fraction of its gaps, for each filler set."""
    rng = random.Random(stem)
    spellings = [
        stem[0]
        + "".join(
            rng.choice(fillers) * (rng.random() < fill_rate) + letter
            for letter in stem[1:]
        )
        for fill_rate in (0, 1, *[0.2, 0.4, 0.6, 0.8] * 3)
        for fillers in (*GAP_FILLERS[1:], GAP_FILLERS[1:])
    ]
    return [
        f"{prefix}{spelling}{suffix}"
        for prefix in (" ", "")
        for suffix in (" ", "")
        for spelling in spellings
    ]


def _fit_passage_classifiers(
    sentences: DataFrame, stems: dict[str, int], max_landmarks: int, limit: int
) -> list[WindowClassifier]:
    """Fit one classifier for bigrams and for stems that rarely match clean text, or return [] if there are none.

    The rate of unseen passages in clean text is estimated from those seen exactly once (Good, 1953). For stems with a
    low rate, unseen obfuscated variants are labelled toxic. The remaining stems are left to the word classifier.
    """
    counts = _word_counts(sentences, StemTrie(stems).read)
    counts = counts.orderBy(F.expr("-toxic - clean"), "word").limit(limit).collect()
    singleton_counts = Counter(stem_of(passage) for passage, _, n in counts if n == 1)
    distinctive = [
        stem_of(stem)
        for stem, n in stems.items()
        if singleton_counts[stem_of(stem)] <= CLEAN_DISGUISES * n
    ]
    if not (
        selected_stems := {
            *distinctive,
            *(stem_of(stem) for stem in stems if " " in stem),
        }
    ):
        return []
    counts = [row for row in counts if stem_of(row.word) in selected_stems]
    toxic = {
        passage: n_toxic
        for passage, n_toxic, n_clean in counts
        if n_toxic >= MIN_SUPPORT and n_toxic > n_clean
    }
    clean = {passage: n for passage, _, n in counts if n and passage not in toxic}
    clean_stripped = {passage.strip() for passage in clean}
    unseen = (
        p
        for variants in zip(*map(_obfuscated_variants, distinctive))
        for p in variants
        if p.strip() not in clean_stripped
    )
    toxic |= {passage: 1 for passage in unseen if passage not in toxic}
    examples = [(p, 1, np.sqrt(n)) for p, n in toxic.items()] + [
        (p, -1, 4 * np.sqrt(n)) for p, n in clean.items()
    ]
    landmarks = [*list(toxic)[: max_landmarks // 2], *clean][:max_landmarks]
    return (
        [WindowClassifier(StemTrie(selected_stems).read, _fit_svm(examples, landmarks))]
        if toxic
        else []
    )


def _most_frequent(df: DataFrame, column: str, limit: int) -> dict[str, int]:
    return dict(
        df.groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .limit(limit)
        .collect()
    )


def _merge_stems_by_prefix(stems: dict[str, int]) -> dict[str, int]:
    """Pool counts by merging each stem into the shortest stem that is a prefix of it."""
    pooled = Counter()
    for stem, n in stems.items():
        pooled[min(filter(stem.startswith, stems), key=len)] += n
    return dict(pooled)


def fit_toxicity(
    sentences: DataFrame,
    landmarks: int = 512,
    max_witnesses: int = 1000,
    max_clean_words: int = 12_000,
    max_word_letters: int = 64,
    max_stems: int = 64,
) -> list[WindowClassifier]:
    """Train a toxicity model on `(text, label)` sentence rows. Labels above 0 are toxic and null labels are ignored.

    Windows are counted over all rows, but the SVMs are fitted on a bounded sample. The word classifier uses the
    `max_witnesses` most frequent witnesses, their spelling variants and the `max_clean_words` most similar clean words,
    skipping words longer than `max_word_letters`. The passage classifier uses up to `max_clean_words` passages from the
    top `max_stems` stems and the top `max_stems` bigrams. Up to half of each SVM's `landmarks` are toxic. The model is
    empty if no feature separates toxic sentences from clean ones.
    """
    model = []
    with materialized_briefly(
        _filter_labelled(sentences).distinct(), "sentences"
    ) as sentences:
        counts = _word_counts(sentences).filter(F.length("word") <= max_word_letters)
        ranked = _rank_toxic_words(sentences, counts, 1)
        phrases = _select_toxic_phrases(sentences, ranked, max_stems)
        candidates = _exclude_matching_texts(
            ranked, sentences, _contains_any_phrase(phrases)
        ).join(counts.filter("toxic > clean"), "word", "left_semi")
        if witnesses := _most_frequent(candidates, "word", max_witnesses):
            hard_negatives = _mine_hard_negatives(
                counts, list(witnesses), max_clean_words
            )
            model.append(_fit_word_classifier(witnesses, hard_negatives, landmarks))
        stems = _most_frequent(
            ranked.filter(f"suspicion >= 0.5 AND length(stem) >= {STEM_LENGTHS[0]}"),
            "stem",
            max_stems,
        )
        if stems := {
            stem: n
            for stem, n in (_merge_stems_by_prefix(stems) | phrases).items()
            if n >= MIN_SUPPORT
        }:
            model += _fit_passage_classifiers(
                sentences, stems, landmarks, max_clean_words
            )
    return model


class _ToxicityScorer:
    """Scores batches of texts within a task, caching each window's margin to avoid recomputing it."""

    def __init__(self, model: Sequence[WindowClassifier]):
        self.parts = [(classifier, {}) for classifier in model]

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        max_margins = np.full(len(texts), -np.inf)
        worst_words = np.full(len(texts), None)
        for classifier, cache in self.parts:
            vocabulary, ids, offsets = classifier.read(texts)
            windows = vocabulary.to_numpy(zero_copy_only=False)
            if len(cache) > WORD_CACHE_SIZE:
                cache.clear()
            uncached = [window for window in windows if window not in cache]
            cache.update(zip(uncached, classifier.machine.margins(uncached).tolist()))
            margins = np.array([cache[window] for window in windows])
            for i in np.flatnonzero(np.diff(offsets)):
                window_ids = ids[offsets[i] : offsets[i + 1]]
                if (
                    margins[top_id := window_ids[margins[window_ids].argmax()]]
                    > max_margins[i]
                ):
                    max_margins[i], worst_words[i] = (
                        margins[top_id],
                        windows[top_id].strip(),
                    )
        return {
            "score": (1 + np.tanh(1.5 * max_margins)) / 2,
            "worst_word": pa.array(worst_words, pa.string()),
        }


def score_toxicity(
    documents: DataFrame, model: Sequence[WindowClassifier]
) -> DataFrame:
    """Add `worst_word`, the most toxic word or passage in `text`, and its `score` from 0 to 1.

    The decision boundary is at 0.5. Ties prefer words over passages, then the earliest occurrence. Null texts, texts
    without letters and all texts under an empty model score 0 with a null `worst_word`. Duplicate rows are preserved,
    and empty input gives empty output. Existing columns with these two names are overwritten, so rename an earlier
    `score` to keep it.
    """
    return annotate(
        documents,
        _ToxicityScorer(model),
        "score double, worst_word string",
        _join_spaced_letters(sanitize_text()),
    )
