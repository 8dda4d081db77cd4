"""Score text quality with a fastText-style classifier over subword embeddings (Joulin et al., 2017).

Each word, word bigram and character n-gram is hashed to a learned embedding. A document's embeddings are averaged and
passed through a softmax layer to get label probabilities. Case and punctuation are preserved because they help identify
low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words, segment_sums
from tillhouse.llm.frames import annotate, sanitize_text
from tillhouse.scratch import materialized_briefly

NGRAM_LENGTHS, BUCKET_BITS = (3, 4), 18
# Reserved embedding rows after the hash buckets: one for all repeated-word bigrams and one for the end of a text.
REPEAT = (1 << BUCKET_BITS) + 1
END = (1 << BUCKET_BITS) + 2


@dataclass(frozen=True)
class _Features:
    """Embedding indices for a batch of texts: `rows` for each distinct word, `pairs` for the bigram at each token."""

    words: Words
    rows: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        words = Words.of(texts)
        buckets, offsets = arrays.hash_character_ngrams(
            words.vocabulary, NGRAM_LENGTHS, BUCKET_BITS
        )
        hashes = arrays.hash_words(words.vocabulary)
        # No n-gram starts at a word's trailing space, so reuse that slot for the whole-word feature.
        buckets[0, offsets[1:] - 1] = hashes >> (64 - BUCKET_BITS)
        is_valid = buckets < 1 << BUCKET_BITS

        next_ids = np.roll(words.ids, -1)
        bigrams = (
            (hashes[words.ids] * arrays.GOLDEN_RATIO_64 + hashes[next_ids])
            >> (64 - BUCKET_BITS)
        ).astype(np.int32)
        bigrams[words.ids == next_ids] = REPEAT
        bigrams[words.offsets[words.offsets > 0] - 1] = END
        return cls(
            words,
            buckets.T[is_valid.T],
            arrays.lengths_to_offsets(is_valid.sum(axis=0))[offsets],
            bigrams,
        )

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Average `weights` over each text's features. A text with no words has only the `END` feature."""
        word_ids = self.words.ids
        text_offsets = self.words.offsets
        sums = segment_sums(
            segment_sums(weights[self.rows], self.offsets)[word_ids]
            + weights[self.pairs],
            text_offsets,
        )
        counts = segment_sums(np.diff(self.offsets)[word_ids] + 1, text_offsets)
        return np.where(counts > 0, sums / np.maximum(counts, 1), weights[END])

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bag of features: its distinct embedding rows and their relative frequencies."""
        sizes = np.diff(self.offsets)
        split_points = self.words.offsets[1:-1]
        for word_ids, bigrams in zip(
            np.split(self.words.ids, split_points), np.split(self.pairs, split_points)
        ):
            word_rows = self.rows[
                arrays.concat_ranges(self.offsets[word_ids], sizes[word_ids])
            ]
            rows, counts = np.unique(
                np.concatenate([word_rows, bigrams]) if len(word_ids) else [END],
                return_counts=True,
            )
            yield rows.astype(np.int32), (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    # Output layer weights, mapping a document embedding to the logits of labels 0 and 1.
    output: np.ndarray
    bias: np.ndarray


def _train_sgd(
    bags: list,
    labels: list[int],
    dimensions: int,
    steps: int,
    initial_lr: float,
    seed: int,
) -> QualityModel:
    """Minimise cross-entropy with SGD, using one document per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((END + 1, dimensions), np.float32)
    bias = np.zeros(2, np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    for step, index in enumerate(rng.integers(len(bags), size=steps) if bags else ()):
        (rows, weights), lr = bags[index], initial_lr * (1 - step / steps)
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        # Normalise the update so the mean embedding moves the same distance regardless of document length.
        embeddings[rows] = vectors - np.outer(
            weights / (weights @ weights), lr * (output @ error)
        )
        output -= lr * np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= lr * error
    return QualityModel(embeddings, output, bias)


def _bounded_sample(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect deduplicated, untruncated rows in hash order, up to `max_documents` rows and `max_bytes` of text."""
    rows = labelled.filter("label IS NOT NULL").select(
        sanitize_text().alias("text"), F.expr("int(label > 0) AS label")
    )
    rows = rows.filter(F.octet_length("text") <= max_bytes).withColumn(
        "draw", F.xxhash64("text", "label")
    )
    with materialized_briefly(rows.dropDuplicates(["draw"]), "labelled") as rows:
        sizes = (
            rows.select("draw", F.octet_length("text").alias("size"))
            .orderBy("draw")
            .limit(max_documents)
            .toArrow()
        )
        selected_draws = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_bytes
        ]
        return (
            rows.filter(F.col("draw") <= int(selected_draws.max(initial=-(2**63))))
            .toArrow()
            .sort_by("draw")
        )


def fit_quality(
    labelled: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
    dimensions: int = 8,
    steps: int = 30_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on a sample of `(text, label)` rows.

    The sample holds at most `max_documents` untruncated texts and `max_bytes` in total. Rows with a null label are
    ignored. With no training rows, the model scores every text 0.5.
    """
    sample = _bounded_sample(labelled, max_documents, max_bytes)
    batches = arrays.slice_texts(sample["text"].combine_chunks(), 1 << 20)
    bags = [bag for texts in batches for bag in _Features.of(texts).bags()]
    return _train_sgd(
        bags, sample["label"].to_pylist(), dimensions, steps, learning_rate, seed
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` has label 1.

    Null, empty and blank texts all get the same score. Duplicate rows are preserved, and empty input produces empty
    output. An existing `score` column is overwritten.
    """
    # Both layers are linear, so tasks only need each embedding's contribution to the difference between the two logits.
    feature_weights = (
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    ).astype(float)
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": np.exp(
                -np.logaddexp(0, -_Features.of(texts).means(feature_weights) - bias)
            )
        }

    return annotate(documents, score_batch, "score double")
