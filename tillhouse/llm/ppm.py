"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

An n-gram is a context plus the next byte, packed into one integer with the next byte in the least significant position.
The boundary byte pads the initial contexts of a text and also serves as the end-of-text marker.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import BOUNDARY_BYTE, concat_ranges, to_utf8

# Contexts that share their last two bytes form one branch of the trie. Shorter contexts form the shared trunk.
BRANCH_BYTES = 2
# With at most two additional context bytes, a branch holds at most 2^24 n-grams regardless of corpus size.
ORDERS = (2, 3, 4)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and per end-of-text marker, along with the per-text offsets."""
    data, offsets = to_utf8(texts)
    counts = np.diff(offsets) + 1
    starts = offsets[:-1] + order * np.arange(len(texts))
    padded = np.pad(np.insert(data, np.repeat(offsets, order), BOUNDARY_BYTE), (0, 7))
    byte_windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    ngrams = (byte_windows >> 8 * (7 - order)).view(np.int64)
    return ngrams[concat_ranges(starts, counts)], offsets + np.arange(len(offsets))


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256 ** (order + 1) - 1)


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up `queries` in the sorted `keys` and return the values from each column, with 0 for missing keys."""
    indices = np.searchsorted(keys, queries)
    is_present = np.append(keys, -1)[indices] == queries
    return [np.append(column, 0)[indices] * is_present for column in columns]


@dataclass(frozen=True)
class _Level:
    """One level of the trie: the sorted contexts at that depth and the counts of their successor bytes."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    successors: np.ndarray
    # Total count of each context's successors in its parent context, where they are excluded after an escape.
    ruled_out: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int, parent: "_Level | None"
    ) -> "_Level":
        ngrams, ngram_ids = np.unique(
            _truncate_ngrams(ngrams, order), return_inverse=True
        )
        contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        counts, parent_counts = np.bincount(ngram_ids, counts), np.ones(len(ngrams))
        if parent:
            (parent_counts,) = _lookup_sorted(
                parent.grams, _truncate_ngrams(ngrams, order - 1), parent.counts
            )
        totals, successors, exclusions = (
            np.bincount(context_ids, weights)
            for weights in (counts, None, parent_counts)
        )
        return cls(ngrams, counts, contexts, totals, successors, exclusions)


class ContextTrie:
    """A PPM context trie holding the trunk and a subset of complete branches.

    Built from the counts of all byte bigrams and of the full-order n-grams in those branches.
    """

    def __init__(
        self,
        order: int,
        trunk: tuple[np.ndarray, np.ndarray],
        branches: tuple[np.ndarray, np.ndarray],
    ):
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            ngram_counts = trunk if depth < BRANCH_BYTES else branches
            self.levels.append(
                _Level.of(*ngram_counts, depth, self.levels[-1] if depth else None)
            )

    def log10_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context.

        Escapes to shorter contexts until one contains the byte, and finally falls back to a uniform distribution.
        """
        log_probs = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            truncated = _truncate_ngrams(ngrams[pending], depth)
            (count,) = _lookup_sorted(level.grams, truncated, level.counts)
            total, escapes, exclusions = _lookup_sorted(
                level.contexts,
                truncated >> 8,
                level.totals,
                level.successors,
                level.ruled_out,
            )
            has_context = total > 0
            weight = np.where(count > 0, count, escapes)
            log_probs[pending[has_context]] += np.log10(
                weight[has_context] / (total - excluded + escapes)[has_context]
            )
            pending = pending[count == 0]
            excluded = exclusions[count == 0]
        log_probs[pending] -= np.log10(256 - excluded)
        return log_probs
