"""Test secret detection and redaction. All keys, tokens and passwords are fake."""

import hashlib
import json
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    stored,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.automaton import compile_patterns
from tillhouse.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

EXAMPLE_SECRETS = {
    "assign": 'API_KEY" : "made.up=1',
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123456789abcdef" * 2,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 3,
    "google": "AIza" + "y" * 35,
    "stripe": "sk_live_" + "z" * 24,
    "jwt": "eyJmadeupheader.eyJmadeupbody.signature",
    "bearer": "Authorization: Bearer " + "w" * 24,
    "url_login": "://someone:invented@",
    "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
}


def spans_by_backtracking(text: str | None, rules=RULES) -> list[dict]:
    matches = [
        (
            match.start(),
            rule_index,
            {
                "kind": rule.kind,
                "start": match.start(),
                "end": match.end(),
                "secret_start": match.start(1),
            },
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"{rule.context}({rule.secret})", text or "", re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    return [span for *_, span in sorted(matches, key=lambda entry: entry[:2])]


def test_automaton_matches_per_rule_regex_results():
    rng = Random(1)
    fragments = [
        *EXAMPLE_SECRETS.values(),
        "token",
        "Secret",
        "ſecret",
        "toKen",
        "AKIA",
        "abcdef",
        "ABC123",
        *" =:'\"\né😀-" * 2,
    ]
    texts = [
        "".join(
            fragment[: rng.choice([3, 99, 99])]
            for fragment in rng.choices(fragments, k=rng.randrange(25))
        )
        for _ in range(4000)
    ]
    assert SecretScanner(RULES).scan(pa.array(texts))["secrets"].to_pylist() == list(
        map(spans_by_backtracking, texts)
    )


def test_match_below_min_length_still_consumes_input():
    result = SecretScanner(BASE_RULES).scan(
        pa.array(["token=token: abcdefgh", "token: abcdefgh", "token=abc", "defgh"])
    )
    assert list(map(len, result["secrets"])) == [0, 1, 0, 0]


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb"; the fifth is the dead state.
    for pattern in ("(?:a|b)*abb", "(?:a*b*)*a(?:bb|b{2})"):
        assert len(compile_patterns([pattern]).accepts) == 5


def test_parallel_lanes_match_sequential_run_with_long_range_state():
    automaton = compile_patterns(["(?:b*ab*a)*b*"])
    data = np.random.default_rng(0).choice(np.frombuffer(b"ab", np.uint8), 3000)
    assert (
        automaton.accepts[automaton.run(data)] == 1 - np.cumsum(data == ord("a")) % 2
    ).all()


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", r"\bword", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])


def test_handles_edge_case_rows_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EXAMPLE_SECRETS.values(),
        "é" * 2_000_000 + "passwd" + " " * 3000 + "=" + "f" * 100_000,
    ]
    df = with_conflicting_columns(documents(spark, texts))
    result = records(find_secrets(df.union(df)))
    assert [row["secrets"] for row in result] == [
        spans_by_backtracking(text) for text in texts for _ in range(2)
    ]
    assert {span["kind"] for row in result for span in row["secrets"]} == {
        rule.kind for rule in RULES
    }
    assert find_secrets(df.limit(0)).isEmpty() and redact_secrets(df.limit(0)).isEmpty()


def test_redaction_preserves_context_and_clean_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é token = {EXAMPLE_SECRETS['hex']}, and {EXAMPLE_SECRETS['access']}",
        " | ".join(EXAMPLE_SECRETS.values()),
    ]
    df = with_conflicting_columns(documents(spark, texts))
    *clean_rows, two_secrets_row, all_secrets_row = records(redact_secrets(df))
    assert clean_rows == records(df)[:-2]
    assert two_secrets_row["text"] == "é token = [REDACTED], and [REDACTED]"
    assert not spans_by_backtracking(all_secrets_row["text"])


def test_private_keys_are_fully_redacted_regardless_of_formatting(spark):
    body = ["bWFkZSB1cCBmb3IgdGhlIHRlc3Q+/w", "bm90IGEga2V5=="]
    plain_pem = [
        "-----BEGIN RSA PRIVATE KEY-----",
        *body,
        "-----END RSA PRIVATE KEY-----",
    ]
    encrypted_pem = [
        plain_pem[0],
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,00FF",
        "",
        *plain_pem[1:],
    ]
    keys = [
        sep.join(lines)
        for lines in (plain_pem, encrypted_pem)
        for sep in ("\n", "\r\n    ", " ", "\n# ", '\\n" +\n "')
    ]
    keys += [
        sep.join(lines[:-1])
        for lines in (plain_pem, encrypted_pem)
        for sep in ("\n", "\n\t")
    ]
    keys += [
        json.dumps("\n".join(lines))[1:-1].replace("/", "\\/")
        for lines in (plain_pem, encrypted_pem[:-1])
    ]
    redacted = records(
        redact_secrets(
            documents(spark, [f'key: "{key}", and more - text' for key in keys])
        )
    )
    assert [row["text"] for row in redacted] == [
        'key: "[REDACTED]", and more - text'
    ] * len(keys)


def test_query_matches_regex_reference_on_sample_data(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in stored(sample, "documents")}
    result = records(queries.secret_spans(spark, sample))
    assert len(result) == len(texts) and any(row["spans"] for row in result)
    for row in result:
        base_spans, all_spans = (
            [
                f"{span['kind']}:{span['start']}:{span['end']}"
                for span in spans_by_backtracking(texts[row["doc_id"]], rules)
            ]
            for rules in (BASE_RULES, RULES)
        )
        counts = {
            f"n_{rule.kind}": sum(span.startswith(rule.kind) for span in base_spans)
            for rule in BASE_RULES
        }
        digest = hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert row == {
            "doc_id": row["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": ",".join(all_spans),
        }
