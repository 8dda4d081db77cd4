"""Score texts with a pretrained byte-level PPM model and an add-one smoothed unigram baseline.

Both models are unpruned count tables over the full training corpus. A bounded number of the most frequent entries is
shipped to every task, which resolves almost all n-grams and words map-side. The remaining entries are looked up with
joins, so scores do not depend on that bound.

Texts are ASCII-lowercased before scoring. They are tokenized on ASCII whitespace, and an end token is appended.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ppm
from tillhouse.llm.arrays import (
    Words,
    make_list_array,
    find_sorted_indices,
    segment_sums,
    make_struct_array,
    slice_texts,
    hash_words,
)
from tillhouse.llm.frames import annotate, sanitize_text
from tillhouse.operators.joins import look_up
from tillhouse.scratch import materialize

# Slice sizes bound memory use: each input byte needs several numeric values, and scoring needs more than counting.
COUNTED_BYTES, SCORED_BYTES = 2 << 20, 1 << 19
# End-of-text token. The empty string cannot collide with a real word.
END = ""
# Approximate number of n-grams in the trie shard that one task builds.
SHARD_GRAMS = 100_000
# Longer words are excluded from the frequent-word table, to bound the bytes shipped to each task.
FREQUENT_WORD_BYTES = 32
RESULT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)


@dataclass(frozen=True)
class CorpusModel:
    order: int
    # `(gram, n)` and `(word, n)` count tables, materialized to shared storage.
    grams: DataFrame
    words: DataFrame


def _aggregate_counts(
    texts: DataFrame, column_ddl: str, count: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Sum the `(values, counts)` from `count` over all text slices. `column_ddl` is the values' name and type."""
    column_name = column_ddl.split()[0]

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_texts(batch["text"], COUNTED_BYTES):
                yield pa.record_batch(
                    list(count(pc.ascii_lower(text_slice))), [column_name, "n"]
                )

    totals_df = (
        texts.mapInArrow(count_slices, f"{column_ddl}, n long")
        .groupBy(column_name)
        .agg(F.sum("n").alias("n"))
    )
    return materialize(totals_df, f"{column_name}-counts")


def _count_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts)
    tokens = pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END])])
    return tokens, np.append(np.bincount(words.ids), len(texts))


def fit_corpus_model(documents: DataFrame, order: int = 4) -> CorpusModel:
    """Count the tokens and byte n-grams (`order` context bytes plus the next byte) in `text`, treating null as empty."""
    if order not in ppm.ORDERS:
        raise ValueError(f"The order must be one of {ppm.ORDERS}.")
    texts = documents.select(sanitize_text().alias("text"))
    ngram_counts = _aggregate_counts(
        texts,
        "gram long",
        lambda text_slice: pc.value_counts(
            ppm.extract_ngrams(text_slice, order)[0]
        ).flatten(),
    )
    return CorpusModel(
        order, ngram_counts, _aggregate_counts(texts, "word string", _count_tokens)
    )


def _filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter by minimum count, using the lowest power-of-two threshold that keeps at most `limit` rows."""
    bit_length = F.length(F.bin("n"))
    cutoff_bits = 0
    for bits, n_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            cutoff_bits = bits
            break
    return counts.filter(bit_length > cutoff_bits)


def _compute_log_probs(
    query_df: DataFrame, max_queries: int, model: CorpusModel
) -> DataFrame:
    """Compute `log10p` for each n-gram in `query_df`, in the task that builds that n-gram's trie branch.

    `max_queries` is an upper bound on the number of query rows and is used to choose the shard count.
    """
    bigram_counts = (
        model.grams.groupBy((F.col("gram") % 256**ppm.BRANCH_BYTES).alias("gram"))
        .agg(F.sum("n"))
        .toArrow()
    )
    order = model.order
    low_order_counts = tuple(column.to_numpy() for column in bigram_counts.columns)

    def score_shard(counts: pa.Table, queries: pa.Table) -> pa.Table:
        trie = ppm.ContextTrie(
            order, low_order_counts, (counts["gram"].to_numpy(), counts["n"].to_numpy())
        )
        return pa.table(
            {
                "gram": queries["asked"],
                "log10p": trie.log10_probabilities(queries["asked"].to_numpy()),
            }
        )

    branch_key = F.shiftright("gram", 8) % 256**ppm.BRANCH_BYTES
    shard = F.pmod(
        F.xxhash64(branch_key),
        F.lit(1 + max(model.grams.count(), max_queries) // SHARD_GRAMS),
    )
    counts_by_shard = model.grams.select(shard.alias("shard"), "gram", "n").groupBy(
        "shard"
    )
    queries_by_shard = query_df.select(
        shard.alias("shard"), F.col("gram").alias("asked")
    ).groupBy("shard")
    return counts_by_shard.cogroup(queries_by_shard).applyInArrow(
        score_shard, "gram long, log10p double"
    )


def _count_values_per_text(
    field_name: str,
    values: pa.Array,
    ids: np.ndarray,
    places: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return each text's distinct values and their occurrence counts, considering only the positions in `places`."""
    n_values = max(len(values), 1)
    keys, counts = np.unique(
        (np.searchsorted(offsets, places, "right") - 1) * n_values + ids[places],
        return_counts=True,
    )
    list_offsets = np.searchsorted(keys, np.arange(len(offsets)) * n_values)
    return make_list_array(
        make_struct_array(**{field_name: values.take(keys % n_values)}, uses=counts),
        list_offsets,
    )


@dataclass(frozen=True)
class _FrequentEntries:
    order: int
    # `(gram, log10p)` sorted by gram, and `(word, n, hash)` sorted by hash.
    grams: pa.Table
    words: pa.Table

    COLUMNS = (
        "n_bytes long, log10p double, rare_grams array<struct<gram: long, uses: int>>, "
        "n_words long, known long, log10_counts double, rare_words array<struct<word: string, uses: int>>"
    )

    def settle(self, texts: pa.Array) -> dict[str, object]:
        """Compute each text's partial scores from frequent n-grams and words, and list the rare ones with counts."""
        texts = pc.ascii_lower(texts)
        ngrams, offsets = ppm.extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_log10p = self.grams["log10p"].take(
            find_sorted_indices(
                self.grams["gram"].to_numpy(), encoded.dictionary.to_numpy()
            )
        )
        log10p = distinct_log10p.take(encoded.indices)
        words = Words.of(texts)
        hash_matches = self.words.take(
            find_sorted_indices(
                self.words["hash"].to_numpy(), hash_words(words.vocabulary)
            )
        )
        counts = (
            pc.if_else(
                pc.equal(hash_matches["word"], words.vocabulary), hash_matches["n"], 0
            )
            .fill_null(0)
            .to_numpy()
        )
        is_known = (counts > 0)[words.ids]
        rare_ngram_idx = np.flatnonzero(log10p.is_null())
        rare_word_idx = np.flatnonzero(~is_known)
        return {
            "n_bytes": np.diff(offsets),
            "log10p": segment_sums(log10p.fill_null(0).to_numpy(), offsets),
            "rare_grams": _count_values_per_text(
                "gram",
                encoded.dictionary,
                encoded.indices.to_numpy(),
                rare_ngram_idx,
                offsets,
            ),
            "n_words": np.diff(words.offsets),
            "known": segment_sums(is_known, words.offsets),
            "log10_counts": segment_sums(
                np.log10(counts + 1)[words.ids], words.offsets
            ),
            "rare_words": _count_values_per_text(
                "word", words.vocabulary, words.ids, rare_word_idx, words.offsets
            ),
        }


def _collect_frequent_entries(model: CorpusModel, limit: int) -> _FrequentEntries:
    """Collect up to `limit` frequent n-grams and `limit // 2` frequent words to the driver."""
    ngrams = _compute_log_probs(
        _filter_most_frequent(model.grams, limit), limit, model
    ).toArrow()
    short_words_df = model.words.filter(
        F.octet_length("word").between(1, FREQUENT_WORD_BYTES)
    )
    words = _filter_most_frequent(short_words_df, limit // 2).toArrow()
    words = words.append_column(
        "hash", pa.array(hash_words(words["word"].combine_chunks()))
    )
    return _FrequentEntries(
        model.order,
        ngrams.sort_by("gram").combine_chunks(),
        words.sort_by("hash").combine_chunks(),
    )


def score_texts(
    documents: DataFrame, model: CorpusModel, frequent_entries: int = 1_000_000
) -> DataFrame:
    """Add language model scores to each row and drop `text`, which is never shuffled.

    `score` is the PPM log10 probability of the text including its end symbol, and `bits_per_byte` is the average code
    length per symbol. `base_score` is the sum of log10((c + 1) / (N + V + 1)) over the text's `n_tokens` tokens, where
    c is the token's training count, N is `train_tokens` and V is the vocabulary size. `n_known` counts tokens with c > 0.

    Null text is treated as empty. Duplicate rows are preserved, and empty input gives empty output. Input columns with
    the same name as a result column are replaced.
    """
    totals_sql = (
        f"coalesce(sum(n), 0), count(*), coalesce(max(IF(word = '{END}', n, NULL)), 0)"
    )
    train_tokens, vocab_size, end_token_count = model.words.selectExpr(
        f"struct({totals_sql})"
    ).first()[0]
    frequent_lookup = _collect_frequent_entries(model, frequent_entries)
    rows_df = documents.drop(*RESULT_COLUMNS).select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    rows_df = annotate(
        rows_df,
        frequent_lookup.settle,
        frequent_lookup.COLUMNS,
        slice_bytes=SCORED_BYTES,
    )
    rows_df = materialize(
        rows_df.drop("text").withColumn("number", F.monotonically_increasing_id()),
        "partial-scores",
    )

    rare_ngrams_df = rows_df.select("number", F.inline("rare_grams"))
    rare_ngrams_df = look_up(
        rare_ngrams_df,
        _compute_log_probs(
            rare_ngrams_df.select("gram").distinct(), rare_ngrams_df.count(), model
        ),
        ["gram"],
    )
    rare_words_df = rows_df.select("number", F.inline("rare_words")).join(
        model.words, "word"
    )
    rare_words_df = rare_words_df.selectExpr(
        "number", "uses AS known", "uses * log10(n + 1) AS log10_counts"
    )
    rare_ngrams_df = rare_ngrams_df.selectExpr("number", "uses * log10p AS log10p")
    sum_exprs = (
        F.sum(column).alias(f"more_{column}")
        for column in ("log10p", "known", "log10_counts")
    )
    rare_sums_df = (
        rare_ngrams_df.unionByName(rare_words_df, allowMissingColumns=True)
        .groupBy("number")
        .agg(*sum_exprs)
    )

    def total(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    n_tokens = F.col("n_words") + 1
    denominator = train_tokens + vocab_size + 1
    base_score = (
        total("log10_counts")
        + math.log10(end_token_count + 1)
        - n_tokens * math.log10(denominator)
    )
    scored_df = rows_df.join(rare_sums_df, "number", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (total("known") + int(end_token_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        total("log10p").alias("score"),
        (-total("log10p") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
    return scored_df.drop("text")
