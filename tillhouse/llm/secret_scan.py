"""Find and redact credentials.

All rules are compiled into one DFA, so each text is scanned once regardless of the number of rules. That pass runs in
reverse and marks match start positions. Only the bytes of each match are then rescanned forwards to find its end.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    BOUNDARY_BYTE,
    character_positions,
    make_list_array,
    make_struct_array,
    to_utf8,
)
from tillhouse.llm.automaton import compile_patterns
from tillhouse.llm.frames import annotate, sanitize_text


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches `context` followed by `secret`. Secrets shorter than `min_length` characters are dropped."""

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        context="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# A private key match extends through its END line, regardless of quoting, escaping or indentation. For a truncated key
# it extends over base64 data, escapes, line breaks with their indentation, and encrypted-key headers.
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_TRUNCATED_KEY_BODY = (
    r"(?:(?:Proc-Type|DEK-Info): [A-Z0-9,-]+|[A-Za-z0-9+/=\\]|[\r\n][ \t]*)*"
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("github", "(?:gh[oprsu]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule(
        "bearer", "[A-Za-z0-9+/_.=-]+", 20, context="(?i:authorization: *bearer) +"
    ),
    SecretRule(
        "url_login", "[A-Za-z0-9%_.-]+:[A-Za-z0-9%_.!$*+=-]+@", 6, context="://"
    ),
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:(?:-{{0,4}}[^-])*-----END {_KEY_LABEL}|{_TRUNCATED_KEY_BODY})",
    ),
)
RULES = BASE_RULES + FORMAT_RULES
SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


class SecretScanner:
    """A compiled rule set: a reverse DFA that finds match starts and a forward DFA that finds match ends."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.finder = compile_patterns(patterns, search_backwards=True)
        if self.finder.accepts[0]:
            raise ValueError("A rule must not match the empty text.")
        self.matcher = compile_patterns(patterns + [rule.context for rule in rules])

    def scan(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = to_utf8(texts)
        data = np.insert(data, offsets[1:], BOUNDARY_BYTE)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_ids, secret_starts, ends = matches.T
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        origin, start, secret_start, end = character_positions(
            data, np.stack([text_starts, starts, secret_starts, ends])
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_ids)
        spans = make_struct_array(
            kind=kinds,
            start=start - origin,
            end=end - origin,
            secret_start=secret_start - origin,
        )
        return {"secrets": make_list_array(spans, np.searchsorted(starts, offsets))}

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(start, rule_id, secret_start, end)` for each match, with positions as byte offsets."""
        states = self.finder.run(data[::-1])[::-1]
        starts = np.flatnonzero((self.finder.accepts != 0)[states])
        rule_masks = self.finder.accepts[states[starts]]
        content = data.tobytes()
        transitions = self.matcher.transitions.data
        accepts = self.matcher.accepts.data
        dead = self.matcher.dead_state
        for rule_id, rule in enumerate(self.rules):
            match_bit = 1 << rule_id
            context_bit = 1 << rule_id + len(self.rules)
            end = 0
            for start in starts[rule_masks & match_bit != 0].data:
                if start < end:
                    continue
                state, position, context_end = 0, start, start
                while (state := transitions[state, content[position]]) != dead:
                    position += 1
                    if accepts[state] & match_bit:
                        secret_start, end = context_end, position
                    if accepts[state] & context_bit:
                        context_end = position
                if (
                    len(content[secret_start:end].decode(errors="ignore"))
                    >= rule.min_length
                ):
                    yield start, rule_id, secret_start, end


@functools.cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add `secrets`: the `(kind, start, end, secret_start)` of every match in `text`, sorted by start, then rule.

    Positions are zero-based code point offsets, and `end` is exclusive. Each rule finds its non-overlapping
    leftmost-longest matches, then drops those that are too short. Matches of different rules may overlap. Null text has
    no matches. Duplicate rows are preserved, empty input gives empty output, and an existing `secrets` column is
    overwritten. Raises `ValueError` if an automaton exceeds 31 rules or 50,000 states.
    """
    return annotate(
        documents, _get_scanner(tuple(rules)).scan, SECRETS_SCHEMA, slice_bytes=1 << 20
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, keeping its context. Overlapping secrets share one mask.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """
    scanner = _get_scanner(tuple(rules))

    def redact(texts: pa.Array) -> dict[str, pa.Array]:
        scanned = zip(texts, scanner.scan(texts)["secrets"].to_pylist())
        return {
            "masked": pa.array(
                [
                    _mask_spans(text.as_py(), spans, mask) if spans else None
                    for text, spans in scanned
                ]
            )
        }

    rows = documents.select(F.struct("*").alias("row"))
    rows = annotate(
        rows, redact, "masked string", sanitize_text("row.text"), slice_bytes=1 << 20
    )
    return rows.select(
        F.col("row").withField("text", F.coalesce("masked", "row.text")).alias("row")
    ).select("row.*")


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span["secret_start"], span["end"]) for span in spans):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]
