"""Span-level language identification.

A word's script narrows the candidates to the languages written in that script. Character n-grams score the word for
each candidate, and the Viterbi algorithm finds the best label sequence given a penalty for every language switch.
"""

import itertools
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words, segment_sums
from tillhouse.llm.frames import annotate, sanitize_text
from tillhouse.scratch import materialized_briefly

UNDETERMINED = "und"
# The main Unicode blocks of each script. Letters from all other blocks share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, SPACE = -1, -2
NGRAM_LENGTHS, BUCKET_BITS = (1, 2, 3, 4), 16
# Each language's feature vector holds its n-gram bucket counts, one spare bucket, and its letter counts per script.
BUCKETS = 1 << BUCKET_BITS
SCRIPTS = len(SCRIPT_RANGES) + 1
# Keeps the model sent to every task under 70 MB.
MAX_LANGUAGES = 256
# A language uses a script if at least this fraction of its letters belongs to that script.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight: the fraction of a language's n-grams assumed to come from other languages (names, loanwords).
BORROWED = 0.02
# The maximum n-gram penalty per word and the penalty for a script mismatch, in nats.
MAX_WORD_COST, WRONG_SCRIPT_COST = 6.0, 1000.0
LANE_WORDS = 250
# Scoring uses about 50 bytes of memory per byte of text in a slice.
SLICE_BYTES = 2 << 20
PREDICTION = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


def _classify_scripts(code_points: np.ndarray) -> np.ndarray:
    """Return the script index of each code point, or `SPACE` or `NO_LETTER` for non-letters."""
    blocks = [
        (low, high, script)
        for script, ranges in enumerate(SCRIPT_RANGES.values())
        for low, high in ranges
    ]
    lows, highs, scripts = np.array(sorted(blocks)).T
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    block_idx = np.searchsorted(lows, alphabet, "right") - 1
    characters = alphabet.view("U1")
    script_ids = np.where(alphabet <= highs[block_idx], scripts[block_idx], SCRIPTS - 1)
    lookup = np.select(
        [np.strings.isalpha(characters), np.strings.isspace(characters)],
        [script_ids, SPACE],
        NO_LETTER,
    )
    return lookup.astype(np.int8)[code_points]


def _count_letters_by_script(words: pa.Array) -> np.ndarray:
    """Return a matrix of letter counts by word and script."""
    code_points, offsets = arrays.to_code_points(words)
    scripts = _classify_scripts(code_points)
    flat_indices = (arrays.owners(offsets) * SCRIPTS + scripts)[scripts >= 0]
    return np.bincount(flat_indices, minlength=len(words) * SCRIPTS).reshape(
        -1, SCRIPTS
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts on Unicode whitespace and before each letter whose script differs from the previous letter's."""
    tokens = Words.of(texts)
    code_points, offsets = arrays.to_code_points(tokens.vocabulary)
    scripts = _classify_scripts(code_points)
    is_split = np.zeros(len(code_points) + 1, bool)
    letters = np.flatnonzero(scripts >= 0)
    spaces = np.flatnonzero(scripts == SPACE)
    is_split[
        np.concatenate(
            [offsets, spaces, spaces + 1, letters[1:][np.diff(scripts[letters]) != 0]]
        )
    ] = True
    splits = np.flatnonzero(is_split)
    if len(splits) == len(offsets):
        return tokens
    data, token_offsets = arrays.to_utf8(tokens.vocabulary)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[splits]
    first_ids = np.searchsorted(splits, offsets)
    counts = np.diff(first_ids)[tokens.ids]
    ids = arrays.concat_ranges(first_ids[tokens.ids], counts)
    shift = np.repeat(tokens.starts - token_offsets[tokens.ids], counts)
    byte_spans = byte_offsets[ids] + shift, byte_offsets[ids + 1] + shift
    return Words(
        arrays.from_utf8(data, byte_offsets),
        ids,
        *byte_spans,
        arrays.lengths_to_offsets(counts)[tokens.offsets],
    )


def _propagate_states(
    states: np.ndarray, transition: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> None:
    """Fill the columns of `states` in place, where `transition(previous columns, positions)` computes the next ones.

    Vectorized lanes start every `LANE_WORDS` positions from the existing values and advance in lockstep. Each lane
    continues into the next and overwrites it until the two converge. The influence of earlier states fades quickly, so
    long texts take no more steps than short ones.
    """
    positions = np.arange(0, states.shape[1], LANE_WORDS)
    for step in itertools.count():
        new_states = transition(states.take(positions - 1, axis=1), positions)
        is_active = (
            (new_states != states.take(positions, axis=1)).any(axis=0)
            if step >= LANE_WORDS
            else True
        )
        states[:, positions] = new_states
        positions = positions[is_active & (positions + 1 < states.shape[1])] + 1
        if not len(positions):
            return


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the label (column) per row of `scores` that maximizes each segment's sum, minus `penalty` per switch."""
    is_continuation = np.ones(len(scores) + 1, bool)
    is_continuation[offsets] = False
    # Best path score per label, relative to the overall best. Paths trailing by more than `penalty` are dropped.
    relative_scores = np.zeros(scores.shape[::-1], scores.dtype)

    def forward_step(previous: np.ndarray, rows: np.ndarray) -> np.ndarray:
        totals = (
            np.maximum(previous, -penalty) * is_continuation[rows]
            + scores.take(rows, axis=0).T
        )
        return totals - totals.max(axis=0)

    _propagate_states(relative_scores, forward_step)
    best_labels = relative_scores.argmax(axis=0)
    reversed_path = np.zeros((1, len(scores)), np.int64)

    def backtrack_step(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        rows = len(scores) - 1 - positions
        return np.where(
            is_continuation[rows + 1]
            & (relative_scores[next_labels, rows] >= -penalty),
            next_labels,
            best_labels[rows],
        )

    _propagate_states(reversed_path, backtrack_step)
    return reversed_path[0, ::-1]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # Indexed by (n-gram bucket, language) and (script, language), respectively.
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def _word_scores(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's letter count, per-language log scores and per-language probabilities."""
        script_counts = _count_letters_by_script(words)
        letter_counts = script_counts.sum(axis=1)
        candidates = self.written_in[script_counts.argmax(axis=1)]
        is_informative = (candidates.any(axis=1) & (letter_counts > 0))[:, None]
        buckets, offsets = arrays.hash_character_ngrams(
            pc.utf8_lower(words), NGRAM_LENGTHS, BUCKET_BITS
        )
        ngram_scores = sum(self.log_probabilities.take(row, axis=0) for row in buckets)
        ngram_scores = segment_sums(ngram_scores, offsets) / len(NGRAM_LENGTHS)
        ngram_scores -= ngram_scores.max(
            axis=1, keepdims=True, where=candidates | ~is_informative, initial=-np.inf
        )
        scores = (
            np.where(
                candidates, np.maximum(ngram_scores, -MAX_WORD_COST), -WRONG_SCRIPT_COST
            )
            * is_informative
        )
        likelihoods = np.exp(scores)
        return (
            letter_counts,
            scores,
            likelihoods / likelihoods.sum(axis=1, keepdims=True) * is_informative,
        )

    def predict(self, texts: pa.Array, switch_penalty: float) -> dict[str, object]:
        words = _tokenize(texts)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        letter_counts, scores, probabilities = self._word_scores(words.vocabulary)
        alpha_idx = np.flatnonzero(letter_counts[words.ids])
        ids = words.ids[alpha_idx]
        offsets = np.searchsorted(alpha_idx, words.offsets)
        labels = viterbi(scores.take(ids, axis=0), offsets, switch_penalty)
        text_idx = arrays.owners(offsets)

        n_langs = len(self.languages)
        coverage = np.bincount(
            text_idx * n_langs + labels, letter_counts[ids], len(texts) * n_langs
        ).reshape(-1, n_langs)
        top_langs = coverage.argmax(axis=1)
        total_letters = coverage.sum(axis=1)
        weighted_probs = segment_sums(
            letter_counts[ids] * probabilities[ids, top_langs[text_idx]], offsets
        )

        span_bounds = np.flatnonzero(
            np.diff(text_idx * n_langs + labels, prepend=-1, append=-1)
        )
        first_idx = span_bounds[:-1]
        last_idx = span_bounds[1:] - 1
        data, text_starts = arrays.to_utf8(texts)
        byte_offsets = [
            text_starts[text_idx[first_idx]],
            words.starts[alpha_idx[first_idx]],
            words.ends[alpha_idx[last_idx]],
        ]
        origin, start, end = arrays.character_positions(data, np.stack(byte_offsets))
        spans = arrays.make_struct_array(
            lang=lang_codes.take(labels[first_idx]),
            start=start - origin,
            end=end - origin,
        )
        return {
            "lang_pred": lang_codes.take(
                np.where(total_letters > 0, top_langs, n_langs)
            ),
            "score": np.minimum(weighted_probs / np.maximum(total_letters, 1), 1),
            "lang_spans": arrays.make_list_array(
                spans, np.searchsorted(first_idx, offsets)
            ),
        }


def _count_features(texts: pa.Array) -> np.ndarray:
    words = _tokenize(texts)
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    buckets, offsets = arrays.hash_character_ngrams(
        pc.utf8_lower(words.vocabulary), NGRAM_LENGTHS, BUCKET_BITS
    )
    weights = np.repeat(word_counts.astype(float), np.diff(offsets))
    ngram_counts = sum(np.bincount(row, weights, BUCKETS + 1) for row in buckets)
    return np.concatenate(
        [
            ngram_counts.astype(np.int64),
            word_counts @ _count_letters_by_script(words.vocabulary),
        ]
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature counts within a task, flushing whenever more than `MAX_LANGUAGES` are buffered."""
    totals = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "n": counts[features],
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            totals[lang] = sum(
                map(_count_features, arrays.slice_texts(texts, SLICE_BYTES)),
                totals.get(lang, 0),
            )
            if len(totals) > MAX_LANGUAGES:
                yield from flush()
    yield from flush()


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram and script counts of texts with a `lang`. If there are none, it always predicts `und`."""
    labelled = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, feature long, n long"
    )
    with materialized_briefly(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")), "ngrams"
    ) as totals:
        if totals.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
        profiles = (
            totals.groupBy("lang")
            .agg(F.collect_list(F.struct("feature", "n")).alias("counts"))
            .toArrow()
        )
    if not len(profiles):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((BUCKETS + 1, 1), np.float32),
            np.zeros((SCRIPTS, 1), bool),
        )
    profiles, counts = profiles.sort_by("lang"), np.zeros(
        (BUCKETS + 1 + SCRIPTS, len(profiles))
    )
    for lang_idx, profile in enumerate(profiles["counts"]):
        counts[profile.values.field("feature").to_numpy(), lang_idx] = (
            profile.values.field("n").to_numpy()
        )
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in (counts[:BUCKETS], counts[-SCRIPTS:])
    )
    smoothed = (1 - BORROWED) * ngram_freqs + BORROWED * (
        ngram_freqs.mean(axis=1, keepdims=True) + 1 / BUCKETS
    ) / 2
    log_probabilities = np.pad(np.log(smoothed), ((0, 1), (0, 0))).astype(np.float32)
    return LanguageModel(
        tuple(profiles["lang"].to_pylist()),
        log_probabilities,
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, the `(lang, start, end)` spans of `text` in code point offsets.

    `lang_pred` is the language whose spans contain the most letters, with ties broken by name, or `und` if the text is
    null or has no letters. `score` is the mean probability of that language over all letters, so it is lower for
    mixed-language text and 0 for a script that none of the model's languages use. Duplicate rows each get a result,
    empty input produces empty output, and existing columns with these three names are replaced.
    """
    # Scoring stores one value per word and language, so use smaller slices for models with many languages.
    slice_bytes = min(SLICE_BYTES, 4 * SLICE_BYTES // len(model.languages))
    return annotate(
        documents,
        lambda texts: model.predict(texts, switch_penalty),
        PREDICTION,
        slice_bytes=slice_bytes,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows identified as one of `languages` with a score of at least `min_score`, unchanged.

    `languages` defaults to all of the model's languages. A model with no languages has no basis for rejecting rows, so
    by default it keeps them all and emits a warning.
    """
    if languages is None and model.languages == (UNDETERMINED,):
        warnings.warn(
            "No language was learned, so no document is rejected for its language.",
            stacklevel=2,
        )
        return documents
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        F.col("lang_pred").isin(allowed_langs) & (F.col("score") >= min_score)
    ).select("row.*")
