"""A depth-limited, word-level suffix tree over one task's data: a batch of texts or a group of prefixes.

Suffixes stop at segment boundaries, which are punctuation and line breaks. Each language has its own root.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    byte_class_mask,
    mix64,
    owners,
    to_utf8,
    hash_words,
)

SEGMENT_DELIMITERS = byte_class_mask(rb"[.,;:!?\x0A-\x0D]")
WORD_BYTES = ~(SEGMENT_DELIMITERS | byte_class_mask(rb"[\x20\x09]"))


def concat_strings(*parts: pa.Array | str, separator: str = " ") -> pa.Array:
    """Concatenate string arrays and string literals element-wise."""
    return pc.binary_join_element_wise(
        *(pc.cast(part, pa.large_string()) for part in (*parts, separator))
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative keys and the inverse indices, like `np.unique`.

    `np.unique` uses an argsort. Counting small keys, or sorting keys packed with their indices, is much faster.
    """
    max_key = int(keys.max(initial=0))
    index_bits = len(keys).bit_length()
    if max_key < len(keys):
        is_present = np.bincount(keys) > 0
        return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[keys]
    if max_key.bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    inverse = np.empty(len(keys), np.int64)
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    inverse[packed & ((1 << index_bits) - 1)] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth: each node's parent, last word and number of suffixes ending there (`leaves`)."""

    parents: np.ndarray
    words: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """`levels[k]` holds the phrases of k + 1 words, sorted by parent. Parents at level 0 index into `languages`."""

    languages: pa.Array
    vocabulary: pa.Array
    levels: list[TreeLevel]

    @classmethod
    def of_texts(cls, languages: pa.Array, texts: pa.Array, depth: int) -> "SuffixTree":
        """Build a tree from all suffixes of the ASCII-lowercased texts."""
        words, segment_offsets = _tokenize_segments(pc.ascii_lower(texts))
        starts = np.arange(len(words.ids))
        suffix_lengths = (
            np.repeat(segment_offsets[1:], np.diff(segment_offsets)) - starts
        )
        return cls._grow(
            languages,
            words,
            starts,
            np.minimum(suffix_lengths, depth),
            np.ones(len(starts)),
            depth,
        )

    @classmethod
    def of_lines(
        cls, languages: pa.Array, texts: pa.Array, counts: np.ndarray, depth: int
    ) -> "SuffixTree":
        """Build a tree from suffixes serialised one per line, with a count for each line."""
        words, line_offsets = _tokenize_segments(texts)
        return cls._grow(
            languages, words, line_offsets[:-1], np.diff(line_offsets), counts, depth
        )

    @classmethod
    def _grow(
        cls,
        languages: pa.Array,
        words: Words,
        starts: np.ndarray,
        lengths: np.ndarray,
        counts: np.ndarray,
        depth: int,
    ) -> "SuffixTree":
        """Insert all suffixes level by level, one word at a time. Suffixes with a common prefix share a node."""
        roots = languages.dictionary_encode()
        vocab_size = max(len(words.vocabulary), 1)
        levels = []
        nodes = roots.indices.to_numpy().astype(np.int64)[owners(words.offsets)[starts]]
        for level in range(depth):
            edge_keys, nodes = distinct(nodes * vocab_size + words.ids[starts + level])
            active = lengths > level + 1
            leaves = np.bincount(
                nodes, np.where(active, 0, counts), len(edge_keys)
            ).astype(np.int64)
            levels.append(TreeLevel(*np.divmod(edge_keys, vocab_size), leaves))
            nodes = nodes[active]
            starts = starts[active]
            lengths = lengths[active]
            counts = counts[active]
        return cls(roots.dictionary, words.vocabulary, levels)

    def totals(self) -> list[np.ndarray]:
        """Return each node's phrase frequency, the sum of `leaves` over its subtree, by level."""
        totals = [self.levels[-1].leaves]
        for level, children in zip(self.levels[-2::-1], self.levels[::-1]):
            totals.append(
                level.leaves
                + np.bincount(children.parents, totals[-1], len(level.leaves)).astype(
                    np.int64
                )
            )
        return totals[::-1]

    def hashes(self) -> list[np.ndarray]:
        """Return a non-negative hash of each node's language and phrase, by level. Hashes are stable across tasks."""
        word_hashes = hash_words(self.vocabulary)
        path_hashes = hash_words(concat_strings(self.languages, ""))
        hashes = []
        for level in self.levels:
            path_hashes = mix64(
                path_hashes[level.parents] * GOLDEN_RATIO_64 + word_hashes[level.words]
            )
            hashes.append((path_hashes >> 1).view(np.int64))
        return hashes

    def spell(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the index into `languages` and the phrase text for the given nodes of a level."""
        words = []
        for tree_level in self.levels[level::-1]:
            words.append(self.vocabulary.take(tree_level.words[nodes]))
            nodes = tree_level.parents[nodes]
        return nodes, concat_strings(*reversed(words))


def _tokenize_segments(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and return their words and the word offsets of their non-empty segments."""
    words = Words.of(texts, WORD_BYTES)
    is_segment_start = np.zeros(len(words.ids) + 1, bool)
    is_segment_start[words.offsets] = True
    is_segment_start[
        np.searchsorted(
            words.starts, np.flatnonzero(SEGMENT_DELIMITERS[to_utf8(texts)[0]])
        )
    ] = True
    return words, np.flatnonzero(is_segment_start)
