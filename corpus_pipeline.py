"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate, redact secrets, and mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory of
input tables. Every stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    secret_scan,
)
from tillhouse.llm.queries import read_table
from tillhouse.scratch import materialize
from tillhouse.session import build_session

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since executors hold several copies of each batch."""
    spark.conf.set(ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, "8m"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labeled documents and drop texts that match none of its languages.

    Null texts and texts without letters are dropped. Duplicate rows are kept or dropped together. If no row has a
    language label, all rows are kept.
    """
    _limit_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster with at least 80% similarity on 5-word shingles.

    Null IDs sort last, ties are broken by text hash, and exact duplicate rows collapse to one. Texts without words are
    always kept.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words fall in 13-word windows that match the benchmark.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    return decontamination.remove_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for non-null texts. All rows are kept, including null texts."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, using the input's token count as the budget.

    Null is treated as a separate source, and duplicate rows are sampled together. The four added columns overwrite
    existing columns with the same names.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, which is written in training order"
    )
    args = parser.parse_args()
    run(build_session(), args.inputs).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
