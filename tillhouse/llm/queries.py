"""Each operator with its production settings, exposed as a function of `(spark, folder)`.

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations`, each as `<table>.parquet`.
Queries that train a model exclude one fold of the documents from training and flag it as `held_out`, so their output
can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    language,
    lm_scoring,
    mixing,
    quality,
    secret_scan,
    toxicity,
)
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.collocations import PhraseConfig, mine_collocations
from tillhouse.llm.frames import in_fold, sample_labelled_documents
from tillhouse.llm.license_templates import LICENSE_NAMES, TEMPLATES
from tillhouse.llm.licenses import find_licenses
from tillhouse.llm.merkle import build_manifest
from tillhouse.llm.minhash import LSHForest
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.range_join import RangeJoinConfig, find_near_vectors

# Maximum number of labelled documents used to train each classifier.
QUALITY_SAMPLE, TOXICITY_SAMPLE = 6000, 12_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document occurrence in a flattened source mix with the same token count as the corpus."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", *mixing.RESULT_COLUMNS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at a 0.5 threshold, and the word or passage behind it."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    sentences = toxicity.label_sentences(
        sample_labelled_documents(documents, labels, "toxic", TOXICITY_SAMPLE)
    )
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(sentences))
    return _select_predictions(scored, held_out, 0.5, "worst_word")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans of the assistant's turns."""
    return format_conversations(read_table(spark, folder, "conversations")).drop(
        "part", "is_whole"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at a 0.3 threshold."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = quality.fit_quality(
        sample_labelled_documents(documents, labels, "quality", QUALITY_SAMPLE),
        QUALITY_SAMPLE,
    )
    return _select_predictions(quality.score_quality(documents, model), held_out, 0.3)


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"""

# DuckDB reference query for `benchmark_contamination`, used by the tests.
BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 13) AS size, words[start : start + 12] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
          FROM (SELECT item_id, {_WORDS_SQL} FROM benchmark) WHERE len(words) > 0)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (SELECT doc_id, unnest(generate_series(1, len(words))) AS start,
                 unnest([words[i : i + size - 1] FOR i IN generate_series(1, len(words))]) AS phrase
          FROM docs, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matching benchmark items."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.contamination_report(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity >= 0.95, and its connected component."""
    return find_near_vectors(
        read_table(spark, folder, "embeddings"), RangeJoinConfig(min_cosine=0.95)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language, confidence score and number of single-language spans."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    predictions = language.identify_languages(
        documents, language.fit_languages(documents.filter(~held_out))
    )
    n_spans = F.size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a PPM byte model and an add-one smoothed word model."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = lm_scoring.fit_corpus_model(documents.filter(~held_out))
    return lm_scoring.score_texts(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose 3-word shingle sets are at least 85% similar."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        LSHForest(shingle_words=3, min_percent=85),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle leaf, its source's subtree root, the corpus root and its inclusion proof."""
    return build_manifest(read_table(spark, folder, "documents"))


# DuckDB reference query for the `document_licenses` columns that are derived from license name matches.
LICENSE_NAMES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
places AS (
    SELECT doc_id, start - 1 AS start,
           CASE WHEN phrase[1:2] = ['mit', 'license'] THEN 'mit' WHEN phrase[1:2] = ['apache', 'license'] THEN 'apache'
                WHEN phrase = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(generate_series(1, len(words))) AS start,
                 unnest([words[i : i + 2] FOR i IN generate_series(1, len(words))]) AS phrase
          FROM docs WHERE list_contains(words, 'license'))
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, highest match confidence and positions of license name matches."""

    def labels_sql(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    name_ids = [TEMPLATES.index(template) for template in LICENSE_NAMES]
    matched = find_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text"), TEMPLATES
    )
    return matched.withColumn(
        "base", F.filter("licenses", lambda match: match["template"].isin(name_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{labels_sql('base')} AS base_labels",
        f"{labels_sql('licenses')} AS labels",
        "coalesce(array_max(licenses.confidence), 0) AS score",
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
              translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), suffixes AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM suffixes)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN counts heads ON (heads.lang, heads.phrase) = (cuts.lang, head)
              JOIN counts rests ON (rests.lang, rests.phrase) = (cuts.lang, rest)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, phrase, max(a) AS longer FROM (SELECT lang, a, unnest([head, rest]) AS phrase FROM cuts) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored LEFT JOIN held USING (lang, phrase)
     JOIN (SELECT lang, count(w1) AS n FROM suffixes GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 50 * a QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams among those that occur at least ten times."""
    config = PhraseConfig(max_words=3, min_count=10, fragment_percent=50)
    return mine_collocations(read_table(spark, folder, "documents"), config, top=2000)
