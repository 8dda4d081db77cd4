"""Helpers for building small test tables for the corpus operators. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Null, empty and blank texts, texts without letters, unusual whitespace and casing, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 ... 34",
    "x",
    "A\x0bb\x0cC\x1cd e\x85f\0g",
    "É é İ K ß",
    "\U0001f600 \U00020000",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "score",
    "size",
    "words",
    "word",
    "document",
    "n",
    "count",
    "number",
    "label",
    "draw",
    "block",
    "n_tokens",
    "n_words",
    "weight",
    "epoch",
    "secrets",
    "masked",
    "lang_pred",
    "kept",
    "start",
    "place",
    "home",
    "a.b",
)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ko mi re su na lo ve ri do an el"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest ID in each row's connected component. `edges` are pairs of indices into `ids`."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in members if ids[index] is not None), default=None)
        for members in components
    ]
