"""The gap-weighted subsequence kernel of Lodhi et al. (2002), and a support vector machine on its Nystroem features.

Two words are similar if they share three-character subsequences, with word boundaries counted as characters. Skipped
characters only decay a subsequence's weight, so a word remains similar to variants with inserted characters.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

# Decay factor per skipped character, and the maximum number of skips per subsequence. The limit is part of the kernel's
# definition (Seewald and Kleedorfer, 2007) and keeps the cost linear in string length.
DECAY, MAX_SKIPPED = 0.6, 3
# Exponent applied to the normalised kernel, which lets the SVM separate words with the same syllables.
DEGREE = 2
BATCH_CHARS = 4096

# Offsets of a subsequence's characters relative to its first character.
_SUBSEQUENCE_OFFSETS = np.array(
    [(0, *offsets) for offsets in itertools.combinations(range(1, MAX_SKIPPED + 3), 2)]
)


def _batch_by_length(words: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield batches of indices of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.flatnonzero(np.bincount(lengths)):
        indices = np.flatnonzero(lengths == length)
        batch_size = BATCH_CHARS // length + 1
        yield from np.split(indices, range(batch_size, len(indices), batch_size))


def _subsequence_features(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised features of equal-length words as sparse `(word index, subsequence key, weight)` arrays."""
    chars = (
        np.array([f" {word} " for word in words])
        .view(np.uint32)
        .reshape(len(words), -1)
        .astype(np.int64)
    )
    triples = (np.arange(chars.shape[1])[:, None, None] + _SUBSEQUENCE_OFFSETS).reshape(
        -1, 3
    )
    first, second, third = triples[triples[:, 2] < chars.shape[1]].T
    # Pack each key with 20 bits per character and the skip count in the lowest two bits.
    keys = (
        chars[:, first] << 42
        | chars[:, second] << 22
        | chars[:, third] << 2
        | (third - first - 2)
    )
    keys = np.sort(np.ascontiguousarray(keys))
    starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
    word_ids = starts // keys.shape[1]
    keys = keys.ravel()
    weights = np.add.reduceat((DECAY ** np.arange(4))[keys & 3], starts)
    return (
        word_ids,
        keys[starts] >> 2,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, so kernel cost scales with the shared subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        postings = []
        for indices in _batch_by_length(words):
            word_ids, keys, weights = _subsequence_features([words[i] for i in indices])
            postings.append((indices[word_ids], keys, weights))
        landmark_ids, keys, weights = map(np.concatenate, zip(*postings))
        order = np.argsort(keys, kind="stable")
        self._keys, counts = np.unique(keys, return_counts=True)
        self._holders = landmark_ids[order]
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(counts)

    def _kernel_rows(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        landmark_keys = pa.array(self._keys)
        n_landmarks = len(self.words)
        for indices in _batch_by_length(words):
            word_ids, keys, weights = _subsequence_features(
                [words[i] for i in indices.tolist()]
            )
            key_ids = pc.index_in(keys, landmark_keys).fill_null(-1).to_numpy()
            shared = np.flatnonzero(key_ids >= 0)
            starts = self._offsets[key_ids[shared]]
            counts = self._offsets[key_ids[shared] + 1] - starts
            postings = concat_ranges(starts, counts)
            cells = (
                np.repeat(word_ids[shared] * n_landmarks, counts)
                + self._holders[postings]
            )
            products = np.repeat(weights[shared], counts) * self._weights[postings]
            yield indices, np.bincount(
                cells, products, len(indices) * n_landmarks
            ).reshape(-1, n_landmarks) ** DEGREE

    def kernel_times(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Multiply the kernel matrix between `words` and the landmarks by a vector or matrix."""
        result = np.empty((len(words), *coefficients.shape[1:]), coefficients.dtype)
        for indices, rows in self._kernel_rows(words):
            result[indices] = rows @ coefficients
        return result

    def closeness(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's kernel similarity to its nearest landmark."""
        result = np.empty(len(words))
        for indices, rows in self._kernel_rows(words):
            result[indices] = rows.max(axis=1)
        return result

    def nystroem_map(self) -> np.ndarray:
        """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.kernel_times(self.words, np.eye(len(self.words)))
        )
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])


@dataclass(frozen=True)
class KernelSVM:
    """A kernel SVM with a fixed bias of -1, so words dissimilar to every landmark get a clearly negative margin."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self.landmarks.kernel_times(words, self.coefficients) - 1


def fit_kernel_svm(
    landmarks: LandmarkIndex,
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
) -> KernelSVM:
    """Minimise the primal squared hinge loss by Newton's method (Chapelle, 2007), with +/-1 labels and sample costs."""
    projection = landmarks.nystroem_map()
    features = landmarks.kernel_times(words, projection)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights - 1), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        is_support = labels * (features @ weights - 1) < 1
        scaled = features[is_support].T * costs[is_support]
        hessian = np.eye(len(weights)) + scaled @ features[is_support]
        step = np.linalg.solve(hessian, scaled @ (labels[is_support] + 1)) - weights
        current_loss = objective(weights)
        while objective(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return KernelSVM(landmarks, projection @ weights)
