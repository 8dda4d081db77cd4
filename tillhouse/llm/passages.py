"""Find the windows of a sentence that contain given stems as gapped subsequences, ignoring word boundaries.

Only these windows need to be scored by a kernel model whose landmarks are spelling variants of the stems. Each window
is encoded as a passage: the stem's letters, with a space wherever the text has non-letters before, between or after
them, and `*` wherever another letter separates two of them. For example, "N.i.txw.i.t!" becomes " n i t*w i t ".
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import to_code_points

# The gap types that can appear next to a letter. A passage's gaps are packed into one base-3 integer, a digit per gap.
GAP_FILLERS = ("", " ", "*")
# The packed gaps must fit in 64 bits, so longer stems are matched by their prefix.
MAX_STEM_LENGTH = 32
# Symbol encoding: 0 for non-letters, 1 for letters not in any stem, and 2 upward for the stems' letters.
_BREAK = 0


def stem_of(passage: str) -> str:
    return passage.replace(" ", "").replace("*", "")[:MAX_STEM_LENGTH]


class StemTrie:
    """A trie of stems with vectorized traversal from all text positions at once."""

    def __init__(self, stems: Iterable[str]):
        stems = set(map(stem_of, stems))
        self._prefixes = sorted(
            {"", *(stem[: n + 1] for stem in stems for n in range(len(stem)))}
        )
        self._alphabet = sorted({letter for stem in stems for letter in stem})
        node_ids = {prefix: node for node, prefix in enumerate(self._prefixes)}
        self._children = np.zeros((len(node_ids), len(self._alphabet) + 2), np.int32)
        for prefix in self._prefixes[1:]:
            self._children[
                node_ids[prefix[:-1]], self._alphabet.index(prefix[-1]) + 2
            ] = node_ids[prefix]
        self._is_stem = np.array([prefix in stems for prefix in self._prefixes])

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as symbols, and return these with the per-text offsets.

        Each run of non-letters is collapsed into one break, and every text is padded with two breaks on either side.
        """
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        alphabet_codes = [ord(letter) for letter in self._alphabet]
        characters = np.arange(
            max([code_points.max(initial=0), *alphabet_codes]) + 1, dtype=np.uint32
        )
        symbol_table = np.strings.isalpha(characters.view("U1")).astype(np.int16)
        symbol_table[alphabet_codes] = np.arange(len(alphabet_codes)) + 2
        symbols = symbol_table[code_points]
        repeated_breaks = np.flatnonzero((symbols[1:] | symbols[:-1]) == _BREAK) + 1
        offsets = offsets - np.searchsorted(repeated_breaks, offsets)
        symbols = np.insert(
            np.delete(symbols, repeated_breaks), np.repeat(offsets, 2), _BREAK
        )
        return symbols, offsets + 2 * np.arange(len(offsets))

    def read(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct passages in the texts, the passage index of each match, and the per-text offsets.

        If several matches of a stem end at the same letter, the one with the fewest leading gaps is kept.
        """
        symbols, text_starts = self._symbols(texts)
        pos = np.flatnonzero((self._children[0] > 0)[symbols])
        nodes, gaps = self._children[0, symbols[pos]], (
            symbols[pos - 1] == _BREAK
        ).astype(np.int64)
        matches = [np.empty((3, 0), np.int64)]
        while len(pos):
            hits = np.flatnonzero(self._is_stem[nodes])
            matches.append(
                np.stack(
                    [
                        pos[hits],
                        nodes[hits],
                        gaps[hits] * len(GAP_FILLERS)
                        + (symbols[pos[hits] + 1] == _BREAK),
                    ]
                )
            )
            next_states = []
            for step in (1, 2):
                children = self._children[nodes, symbols[pos + step]]
                active = np.flatnonzero(children)
                gap = 0 if step == 1 else 1 + (symbols[pos[active] + 1] != _BREAK)
                next_states.append(
                    np.stack(
                        [
                            pos[active] + step,
                            children[active],
                            gaps[active] * len(GAP_FILLERS) + gap,
                        ]
                    )
                )
            next_states = np.hstack(next_states)
            next_states = next_states[:, np.lexsort(next_states[::-1])]
            pos, nodes, gaps = next_states[
                :, np.diff(next_states[:2], prepend=-1).any(axis=0)
            ]
        matches = np.hstack(matches)
        matches = matches[:, np.argsort(matches[0], kind="stable")]
        unique_matches, passage_ids = np.unique(
            matches[1:], axis=1, return_inverse=True
        )
        passages = pa.array(
            [self._spell(node, gaps) for node, gaps in unique_matches.T.tolist()],
            pa.string(),
        )
        return passages, passage_ids.ravel(), np.searchsorted(matches[0], text_starts)

    def _spell(self, node: int, gaps: int) -> str:
        stem = self._prefixes[node]
        digits = np.base_repr(gaps, len(GAP_FILLERS)).zfill(len(stem) + 1)
        return "".join(
            GAP_FILLERS[int(digit)] + letter
            for digit, letter in zip(digits, [*stem, ""])
        )
