"""Tests for language identification, using synthetic languages generated from a few syllables each."""

import itertools
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.hashes import ngram_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_multiset,
    generate_text,
    records,
    stored,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import language, queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.frames import in_fold
from tillhouse.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
    viterbi,
)

SYLLABLES = {
    "aa": "ta ko mi re su na",
    "bb": "sch pf ung ei tz ch",
    "cc": "да не ко ми ро ту",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    rows += [("without a language", None), (None, "aa"), ("", "never written")]
    return fit_languages(
        with_conflicting_columns(table(spark, "text string, lang string", rows))
    )


@pytest.mark.parametrize("lane_words", [1, 3, 1000])
def test_viterbi_finds_optimal_path(monkeypatch, lane_words):
    monkeypatch.setattr(language, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    labels = viterbi(scores, offsets, 2.0)

    def score_path(word_scores: np.ndarray, path) -> float:
        return sum(
            row[label] for row, label in zip(word_scores, path)
        ) - 2 * np.count_nonzero(np.diff(path))

    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(scores[start:end], path)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], labels[start:end]) == best_score


def test_segments_mixed_text_but_ignores_single_loanword(spark, model):
    rng = Random(4)
    parts = {
        lang: generate_text(rng, num_words, SYLLABLES[lang])
        for lang, num_words in (("cc", 1), ("aa", 12), ("bb", 40))
    }
    loanword_text = f"{parts['aa']} schungpf {parts['aa']}"
    mixed, monolingual = records(
        identify_languages(
            documents(spark, [" 42 ".join(parts.values()), loanword_text]), model
        )
    )
    assert {
        span["lang"]: mixed["text"][span["start"] : span["end"]]
        for span in mixed["lang_spans"]
    } == parts
    assert (
        mixed["lang_pred"],
        monolingual["lang_pred"],
        len(monolingual["lang_spans"]),
    ) == ("bb", "aa", 1)
    assert 0.5 < mixed["score"] < monolingual["score"] <= 1


def test_segments_text_without_ascii_spaces(spark, model):
    rng = Random(4)
    aa_text, bb_text = (
        generate_text(rng, 12, SYLLABLES[lang]).replace(" ", "\xa0")
        for lang in ("aa", "bb")
    )
    expected = [
        [("aa", aa_text), ("bb", bb_text)],
        [("cc", "данеко,"), ("aa", "takomire"), ("cc", "ротуми")],
    ]
    texts = [f"{aa_text}\u3000{bb_text}", "".join(part for _, part in expected[1])]
    predictions = records(
        identify_languages(documents(spark, texts).coalesce(1), model)
    )
    assert [
        [(s["lang"], row["text"][s["start"] : s["end"]]) for s in row["lang_spans"]]
        for row in predictions
    ] == expected


def test_span_length_ties_are_broken_by_language_name(spark, model):
    assert collect_multiset(
        identify_languages(documents(spark, ["дане tako", "tako дане"]), model),
        "lang_pred",
    ) == {("aa",): 2}


def test_fit_and_prediction_match_brute_force_reference(spark):
    rng, langs = Random(24), ("aa", "bb")
    corpus = {
        "aa": generate_text(rng, 300, "ta ko mi ei"),
        "bb": generate_text(rng, 300, "sch ta ung ei"),
    }

    def get_buckets(word: str) -> list[int]:
        return ngram_buckets(word, language.NGRAM_LENGTHS, language.BUCKET_BITS)

    counts = {
        lang: Counter(b for word in text.split() for b in get_buckets(word))
        for lang, text in corpus.items()
    }

    def smoothed_prob(bucket: int, lang: str) -> float:
        freqs = {
            name: bucket_counts[bucket] / bucket_counts.total()
            for name, bucket_counts in counts.items()
        }
        return (
            0.98 * freqs[lang]
            + 0.02 * (sum(freqs.values()) / 2 + 2**-language.BUCKET_BITS) / 2
        )

    def score_word(word: str) -> dict[str, float]:
        log_probs = {
            lang: sum(
                math.log(smoothed_prob(bucket, lang)) for bucket in get_buckets(word)
            )
            / 4
            for lang in langs
        }
        return {
            lang: max(log_prob - max(log_probs.values()), -language.MAX_WORD_COST)
            for lang, log_prob in log_probs.items()
        }

    model = fit_languages(table(spark, "lang string, text string", corpus.items()))
    texts = [generate_text(rng, 7, "ta ko mi ei sch ung") for _ in range(30)]
    for row in records(
        identify_languages(documents(spark, texts), model, switch_penalty=2.3)
    ):
        words = row["text"].split()
        word_scores = list(map(score_word, words))
        path_scores = {
            path: sum(scores[lang] for scores, lang in zip(word_scores, path))
            - 2.3 * len(list(itertools.groupby(path)))
            for path in itertools.product(langs, repeat=len(words))
        }
        best_path = max(path_scores, key=path_scores.get)
        top_lang = max(
            langs,
            key=lambda name: sum(
                len(word) for word, lang in zip(words, best_path) if lang == name
            ),
        )
        probs = [
            math.exp(scores[top_lang]) / sum(map(math.exp, scores.values()))
            for scores in word_scores
        ]
        assert [span["lang"] for span in row["lang_spans"]] == [
            lang for lang, _ in itertools.groupby(best_path)
        ]
        expected_score = np.average(probs, weights=list(map(len, words)))
        assert (row["lang_pred"], row["score"]) == (
            top_lang,
            pytest.approx(expected_score, abs=1e-4),
        )


def test_unseen_words_are_classified_by_script(spark, model):
    known_script, unknown_script = records(
        identify_languages(documents(spark, ["щ ъэ", "αβγ δε"]), model)
    )
    assert (known_script["lang_pred"], known_script["score"]) == ("cc", 1)
    assert (unknown_script["lang_pred"], unknown_script["score"]) == ("aa", 0)


def test_handles_edge_cases_and_very_long_texts(spark, model):
    rng = Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 30_000, SYLLABLES["bb"]),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    predictions = records(identify_languages(docs_df.union(docs_df), model))
    assert (
        predictions[::2] == predictions[1::2] and predictions[-1]["lang_pred"] == "bb"
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_languages(table(spark, "text string, lang string", []))
    docs_df = documents(spark, ["tako", None])
    assert collect_multiset(
        identify_languages(docs_df, untrained_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert filter_by_language(docs_df, untrained_model, ["aa"]).isEmpty()
    with pytest.warns(UserWarning, match="No language was learned"):
        assert records(filter_by_language(docs_df, untrained_model)) == records(docs_df)


def test_filter_drops_rejected_rows_and_leaves_others_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["tako mire", "schung eitz", "123", None, "αβγ δε"])
    )
    assert records(filter_by_language(docs_df, model)) == records(docs_df)[:2]
    assert records(filter_by_language(docs_df, model, ["bb"])) == records(docs_df)[1:2]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in stored(sample, "documents")}
    predictions = records(queries.document_languages(spark, sample))
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.97
    )

    masked_lang = F.when(in_fold(3, 1), "hidden").otherwise(F.col("lang"))
    queries.read_table(spark, sample, "documents").withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(queries.document_languages(spark, str(tmp_path))) == predictions
