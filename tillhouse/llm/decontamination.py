"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

The benchmark's distinct word windows (n-grams) are broadcast as a hash table. Each document's windows are looked up
map-side, every hit is verified word by word, and only hits are shuffled. Each window references the set of items that
contain it by a single digest, so a preamble shared by many items causes no join fan-out.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
consecutive words of an item, or the entire item if it is shorter. Null texts have no words.
"""

import functools
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small, row_key
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATOR_CHARS}]+"
METRIC_COLUMNS = ("n_words", "n_hit", "hit_words", "item_ids", "contaminated")
# Overhead per window in a broadcast table, excluding its text.
ENTRY_BYTES = 128


@dataclass(frozen=True)
class ContaminationRule:
    window_words: int = 13
    # A document is contaminated if it has a hit and hits cover at least this percentage of its words.
    min_percent: int = 5
    # Larger benchmarks are split into shards of about this size, and the documents are scanned once per shard.
    max_broadcast_bytes: int = 128 << 20

    def is_met(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * n_words)


def _tokenize() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _add_window_metadata(windows: DataFrame) -> DataFrame:
    """Convert each `window` to a phrase and add its length, hash, first-word hash and a digest of its item ids."""
    return windows.selectExpr(
        "array_join(window, ' ') AS phrase",
        "size(window) AS length",
        "xxhash64(window) AS window_hash",
        "xxhash64(coalesce(get(window, 0), '')) AS opening",
        "unhex(sha2(to_json(item_ids), 256)) AS item_set",
        "item_ids",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark's distinct windows, materialized to shared storage."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    windows = starts.groupBy(F.slice("words", "start", window_words).alias("window"))
    return materialize(
        _add_window_metadata(
            windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        ),
        "windows",
    )


def _find_occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return every verified occurrence of a window in the documents.

    At each word, only the lengths of windows starting with that word are checked. An empty sentinel word is appended
    to each text. The empty window matches at that sentinel, so it occurs exactly once in every row.
    """
    padded_words = F.array_append(F.coalesce(_tokenize(), F.array()), "").alias("words")
    tokenized = documents.select(
        "doc_id", row_key("doc_id", "text").alias("document"), padded_words
    )
    words = tokenized.selectExpr(
        "*", "posexplode_outer(words) AS (start, word)"
    ).withColumn("opening", F.xxhash64("word"))
    lengths_by_first_word = F.broadcast(windows.select("opening", "length").distinct())
    candidates = words.join(lengths_by_first_word, "opening").filter(
        "start + length < size(words)"
    )
    window = F.slice("words", F.col("start") + 1, F.col("length"))
    lookup = F.broadcast(windows.select("window_hash", "phrase", "item_set"))
    # Use array_contains instead of equality so the comparison runs after the lookup and stays out of the join key.
    is_exact_match = F.array_contains(F.array("phrase"), F.array_join(window, " "))
    hits = candidates.join(
        lookup, (F.xxhash64(window) == F.col("window_hash")) & is_exact_match
    )
    return hits.selectExpr(
        "doc_id",
        "document",
        "size(words) - 1L AS n_words",
        "start",
        "length",
        "item_set",
    )


def _aggregate_hits(
    documents: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the word count, matched word positions and matched item sets for each document containing a window."""
    total_bytes = windows.selectExpr(
        f"sum(octet_length(phrase) + {ENTRY_BYTES})"
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / rule.max_broadcast_bytes)
    shard_id = F.pmod("window_hash", F.lit(n_shards))
    shard_hits = [
        _find_occurrences(documents, windows.filter(shard_id == i))
        for i in range(n_shards)
    ]
    if n_shards > 1:
        shard_hits = [materialize(df, "benchmark-hits") for df in shard_hits]
    hits = functools.reduce(DataFrame.union, shard_hits).groupBy(
        "doc_id", "document", "n_words"
    )
    hits = hits.agg(
        F.expr("collect_set(IF(length > 0, struct(start, length), NULL)) AS spans"),
        F.expr("collect_set(item_set) AS item_sets"),
        F.expr("count_if(length = 0) AS copies"),
    )
    positions_expr = "flatten(transform(spans, span -> sequence(span.start, span.start + span.length - 1)))"
    hits = hits.selectExpr(
        "* EXCEPT (spans)", f"sort_array(array_distinct({positions_expr})) AS hit_words"
    )
    return materialize(
        hits.withColumn("n_hit", F.size("hit_words").cast("long")), "benchmark-hits"
    )


def _compute_metrics(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Compute `METRIC_COLUMNS` and the row count (`copies`) for each distinct `document` key."""
    windows = _build_benchmark_windows(benchmark, rule.window_words)
    empty_window = documents.sparkSession.range(1).selectExpr(
        "array_compact(array(string(NULL))) AS window"
    )
    empty_window = _add_window_metadata(
        empty_window.withColumn(
            "item_ids", F.lit(None).cast(windows.schema["item_ids"].dataType)
        )
    )
    hits = _aggregate_hits(documents, windows.union(empty_window), rule)
    item_sets = materialize(
        windows.select("item_set", "item_ids").distinct(), "item-sets"
    )
    doc_item_sets = hits.select("document", F.explode("item_sets").alias("item_set"))
    items = skew_join(doc_item_sets, item_sets, ["item_set"], ["document"]).groupBy(
        "document"
    )
    items = items.agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
        )
    )
    return hits.join(items, "document", "left").withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": rule.is_met(F.col("n_hit"), F.col("n_words")),
        }
    )


def _with_document_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.struct("*").alias("row"), row_key("doc_id", "text").alias("document")
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report each `(doc_id, text)` row's id and overlap with the `(item_id, text)` benchmark, from a single scan.

    `hit_words` lists the zero-based positions of words covered by any matching window, `n_hit` is their count, and
    `n_words` is the total word count. `item_ids` lists the distinct matching items; an item with a null id still
    matches but is not listed. `contaminated` indicates whether the rule is met. Duplicate rows each get a result, and
    empty input produces empty output.
    """
    explode_copies = F.expr("explode(array_repeat(true, int(copies)))")
    return (
        _compute_metrics(documents, benchmark, rule)
        .withColumn("copy", explode_copies)
        .select("doc_id", *METRIC_COLUMNS)
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add the `contamination_report` metrics to each row, replacing existing columns with the same names."""
    with_metrics = _with_document_key(documents.drop(*METRIC_COLUMNS)).join(
        _compute_metrics(documents, benchmark, rule), "document"
    )
    return with_metrics.select("row.*", *METRIC_COLUMNS)


def remove_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated rows and return the rest unchanged."""
    hits = _aggregate_hits(
        documents, _build_benchmark_windows(benchmark, rule.window_words), rule
    )
    contaminated = hits.filter(rule.is_met(F.col("n_hit"), F.col("n_words"))).select(
        "document"
    )
    return (
        _with_document_key(documents)
        .join(broadcast_if_small(contaminated), "document", "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`. Rows without hits are returned unchanged."""
    tokens = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}[{SEPARATOR_CHARS}]*"), 0
    )
    hits = _aggregate_hits(
        documents, _build_benchmark_windows(benchmark, rule.window_words), rule
    )
    joined = _with_document_key(documents).join(hits, "document", "left")
    joined = joined.withColumn("pieces", F.when(F.col("n_hit") > 0, tokens))
    clean_tokens = F.expr(
        "transform(array_except(sequence(0, size(pieces) - 1), hit_words), place -> pieces[place])"
    )
    clean_text = F.concat(
        F.regexp_extract("row.text", f"^[{SEPARATOR_CHARS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    text = F.when(F.col("n_hit") > 0, clean_text).otherwise(F.col("row.text"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
