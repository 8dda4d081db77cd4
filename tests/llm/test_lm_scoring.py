import math
import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    records,
    stored,
    with_conflicting_columns,
)
from tillhouse.llm import lm_scoring, ppm, queries
from tillhouse.llm.lm_scoring import fit_corpus_model, score_texts


def steps(text: str | None, order: int):
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))


class ReferenceModels:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.tokens = Counter(
            token for text in texts for token in [*split_lowercase_words(text), None]
        )
        for (context, symbol), n in Counter(
            ngram for text in texts for ngram in steps(text, order)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += n

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.followers[context[start:]]:
                total = sum(
                    n
                    for candidate, n in symbol_counts.items()
                    if candidate not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    symbol_counts
                ) / total, excluded | set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> dict:
        counts = [self.tokens[token] for token in [*split_lowercase_words(text), None]]
        total = self.tokens.total()
        return {
            "n_tokens": len(counts),
            "n_known": np.count_nonzero(counts),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((n + 1) / (total + len(self.tokens) + 1)) for n in counts
            ),
            "score": sum(
                n * math.log10(self.probability(*ngram))
                for ngram, n in Counter(steps(text, self.order)).items()
            ),
        }

    def assert_agrees(self, row: dict, text: str | None) -> None:
        expected = self.scores(text)
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "frequent_entries"), [(4, 1_000_000), (4, 40), (2, 0)]
)
def test_scores_match_reference_for_any_frequent_entry_limit(
    spark, monkeypatch, order, frequent_entries
):
    monkeypatch.setattr(lm_scoring, "SHARD_GRAMS", 100)
    rng = Random(14)
    train_texts = (
        [generate_text(rng, 30).title() for _ in range(40)]
        + EDGE_CASE_TEXTS[:-2]
        + ["w" * 100]
    )
    eval_texts = [
        *train_texts[-12:],
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 9, "ta ko zu qé") for _ in range(20)),
        "Tako zz " * 300_000,
    ]
    model = fit_corpus_model(
        with_conflicting_columns(documents(spark, train_texts)), order
    )
    df = with_conflicting_columns(documents(spark, eval_texts))
    reference = ReferenceModels(train_texts, order)
    result = records(
        score_texts(df.union(df.filter("doc_id < 3")), model, frequent_entries)
    )
    assert len(result) == len(eval_texts) + 3 and result[0]["number"] == "extra"
    for row in result:
        reference.assert_agrees(row, eval_texts[row["doc_id"]])


def test_rare_ngram_is_looked_up_once_per_document(spark):
    model = fit_corpus_model(documents(spark, ["other words"]))
    with patch.object(lm_scoring, "look_up", wraps=lm_scoring.look_up) as lookup_spy:
        score_texts(documents(spark, ["xyz " * 100_000]), model)
    assert lookup_spy.call_args.args[0].count() == 9


def test_conditional_probabilities_sum_to_one():
    ngrams, counts = np.unique(
        ppm.extract_ngrams(pa.array(["abracadabra", "abba cab", ""]), 4)[0],
        return_counts=True,
    )
    trie = ppm.ContextTrie(4, (ngrams, counts), (ngrams, counts))
    for context in (b"abra", b"zzab", b"zzzz", b"\xff" * 4):
        continuations = (int.from_bytes(context) << 8) + np.arange(256)
        assert (10 ** trie.log10_probabilities(continuations)).sum() == pytest.approx(1)


def test_empty_tables(spark):
    df = documents(spark, ["ab c"])
    empty_model = fit_corpus_model(df.limit(0))
    ReferenceModels([], 4).assert_agrees(
        records(score_texts(df, empty_model))[0], "ab c"
    )
    assert score_texts(df.limit(0), empty_model).isEmpty()


def test_query_trains_on_six_of_seven_folds(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in stored(sample, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference = ReferenceModels(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 4
    )
    result = records(queries.text_likelihoods(spark, sample))
    assert {row["doc_id"]: row["held_out"] for row in result} == held_out
    for row in result[::10]:
        reference.assert_agrees(row, texts[row["doc_id"]])
