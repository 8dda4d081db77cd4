"""Compile text templates in SPDX license list markup into a single word-level NFA.

    <<beginOptional>> ... <<endOptional>>     optional region, which may be nested
    <<var;name="who";match="authors?|owner">> alternatives, if the regex uses only words, groups, `|` and `?`
    <<var;name="holder";match=".+">>          wildcard matching arbitrary words, for any other regex

All other text is required. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
punctuation, line breaks and comment markers are ignored.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import Words, byte_class_mask, concat_ranges

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD_BYTES = byte_class_mask(WORD_CHARACTER.encode())
# Number of candidate start positions per batch, which bounds memory use regardless of text length.
STARTS_AT_ONCE = 1 << 16

_MARKUP = re.compile(r'<<(beginOptional|endOptional|var)\b((?:"[^"]*"|[^">])*)>>')
_SPELLED_OUT = re.compile(r"[\w ,'/|()?-]*")
_INNERMOST_CHOICE = re.compile(r"\(([^()?]*)\)\??|([^()|?])\?")
_LENGTH_LIMIT = re.compile(r"\.\{\d*,(\d+)}")
_START, _ANY_WORD = 0, 0


def _tokenize(text: str) -> list[str]:
    return re.findall(f"{WORD_CHARACTER}+", text.encode().lower().decode())


def _expand_pattern(pattern: str) -> set[str]:
    """Return all strings matched by a regex made of words, groups, `|` and `?`."""
    choice = _INNERMOST_CHOICE.search(pattern)
    if not choice:
        return set(pattern.split("|"))
    prefix = pattern[: choice.start()]
    suffix = pattern[choice.end() :]
    options = (choice[2] or choice[1]).split("|") + [""] * choice[0].endswith("?")
    return {
        variant
        for option in options
        for variant in _expand_pattern(prefix + option + suffix)
    }


class TemplateAutomaton:
    """A Glushkov automaton with one state per template word and one per word that a wildcard can consume.

    A wildcard consumes up to `free_words` words, capped by any length limit such as `.{0,20}`, and at least one unless
    its regex matches the empty string. Leading and trailing wildcards consume nothing, since a match may be surrounded
    by arbitrary text.
    """

    def __init__(self, templates: Sequence[str], free_words: int = 30):
        self._free_words = free_words
        self._word_ids: dict[str, int] = {"": _ANY_WORD}
        self._accepted, edges = [-1], []
        for template_id, markup in enumerate(templates):
            for state in self._compile(markup, edges):
                self._accepted[state] = template_id
        sources, words, targets = np.array(sorted(edges), np.int64).reshape(-1, 3).T
        self._vocabulary, self._accepted = pa.array(
            self._word_ids, pa.large_string()
        ), np.array(self._accepted)
        # Reserve one extra id for out-of-vocabulary words.
        self._width = len(self._vocabulary) + 1
        self._edge_keys = sources * self._width + words
        self._targets = targets
        self._opens = np.isin(np.arange(self._width), words[sources == _START])

    def _compile(self, markup: str, edges: list[tuple[int, int, int]]) -> set[int]:
        """Append a template's `(state, word, next state)` transitions to `edges` and return its accepting states."""

        def add_path(states: set[int], words: Sequence[str]) -> set[int]:
            for word in words:
                word_id, target = self._word_ids.setdefault(
                    word, len(self._word_ids)
                ), len(self._accepted)
                self._accepted.append(-1)
                edges.extend((state, word_id, target) for state in states)
                states = {target}
            return states

        # The next word can follow any state in `frontier`; a match can end at any state in `accepting`.
        frontier, accepting, optional_stack = {_START}, {_START}, []
        for kind, content in self._regions(markup):
            if kind == "beginOptional":
                optional_stack.append((frontier, accepting))
            elif kind == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        f"An optional region ends that never began: {markup!r}"
                    )
                prev_frontier, prev_accepting = optional_stack.pop()
                frontier, accepting = (
                    frontier | prev_frontier,
                    accepting | prev_accepting,
                )
            elif kind == "free":
                reached = frontier - {_START}
                frontier = (
                    frontier if re.fullmatch(content, "") else frontier & {_START}
                )
                for _ in range(self._room(content) if reached else 0):
                    reached = add_path(reached, [""])
                    frontier = frontier | reached
            else:
                variants = sorted(
                    map(
                        _tokenize,
                        _expand_pattern(content) if kind == "choice" else [content],
                    )
                )
                reached = {
                    state
                    for words in variants
                    if words
                    for state in add_path(frontier, words)
                }
                frontier, accepting = (
                    (reached, reached)
                    if all(variants)
                    else (frontier | reached, accepting | reached)
                )
        if optional_stack or _START in accepting:
            raise ValueError(
                f"A template needs mandatory wording, and an end for each optional region: {markup!r}"
            )
        return accepting

    def _room(self, pattern: str) -> int:
        """Return a wildcard's maximum word count. Each word and each separator needs at least one character."""
        limit = _LENGTH_LIMIT.fullmatch(pattern)
        return (
            min(self._free_words, (int(limit[1]) + 1) // 2)
            if limit
            else self._free_words
        )

    @staticmethod
    def _regions(markup: str) -> Iterator[tuple[str, str]]:
        first, *rest = _MARKUP.split(markup)
        yield "wording", first
        for tag, attributes, literal in zip(rest[::3], rest[1::3], rest[2::3]):
            pattern = next(
                iter(re.findall(r'\bmatch="([^"]*)"', attributes)), ".+"
            ).replace("(?:", "(")
            yield (
                tag
                if tag != "var"
                else "choice" if _SPELLED_OUT.fullmatch(pattern) else "free"
            ), pattern
            yield "wording", literal

    def matches(self, words: Words) -> np.ndarray:
        """Return sorted `(start, template, end)` rows with word offsets, dropping nested matches of one template."""
        vocab_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            self._width - 1
        )
        ids = vocab_ids.to_numpy()[words.ids]
        starts = np.flatnonzero(self._opens[ids])
        spans = [np.empty((0, 3), np.int64)]
        for batch in np.split(
            starts, range(STARTS_AT_ONCE, len(starts), STARTS_AT_ONCE)
        ):
            spans += self._run(
                ids,
                batch,
                words.offsets[np.searchsorted(words.offsets, batch, "right")],
            )
        start, template, end = (spans := np.concatenate(spans)).T
        order = np.lexsort((-end, start, template))
        end_keys = (template * (len(ids) + 1) + end)[order]
        outermost = order[np.diff(np.maximum.accumulate(end_keys), prepend=-1) > 0]
        return spans[outermost[np.argsort(start[outermost], kind="stable")]]

    def _run(
        self, ids: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Simulate the NFA from all start positions in lockstep, each until its text ends or no states are active."""
        runs = np.arange(len(starts))
        states = np.full(len(starts), _START)
        length = 0
        while len(runs):
            row_offsets = states * self._width
            keys = np.concatenate(
                [row_offsets + ids[starts[runs] + length], row_offsets + _ANY_WORD]
            )
            first_edge = np.searchsorted(self._edge_keys, keys)
            counts = np.searchsorted(self._edge_keys, keys, "right") - first_edge
            next_keys = (
                np.repeat(np.tile(runs, 2), counts) * len(self._accepted)
                + self._targets[concat_ranges(first_edge, counts)]
            )
            (runs, states), length = (
                np.divmod(np.unique(next_keys), len(self._accepted)),
                length + 1,
            )
            start = starts[runs]
            template = self._accepted[states]
            yield np.column_stack([start, template, start + length])[template >= 0]
            active = start + length < text_ends[runs]
            runs, states = runs[active], states[active]
