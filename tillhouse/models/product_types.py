"""Predict missing catalog product types from product titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import first_per_key

_TITLE_WORDS = r"array_distinct(regexp_extract_all(lower(title), r'[\p{L}\p{N}]+', 0))"


def fit_word_votes(training: DataFrame) -> DataFrame:
    """Fit the model: each word's most frequent product type, and the `weight` of its vote for that type.

    The weight is the fourth power of the type's smoothed share, so one discriminative word such as 'skillet' outweighs
    many generic ones. Weights are integers, so sums do not depend on summation order.
    """
    grouped = training.selectExpr(
        "product_type", f"explode({_TITLE_WORDS}) AS word"
    ).groupBy("word", "product_type")
    return (
        grouped.count()
        .groupBy("word")
        .agg(
            *aliased_columns(
                vote="min(struct(-count, product_type)).product_type",
                weight="ceil(1e6 * pow(max(count) / (sum(count) + 1), 4))",
            )
        )
    )


def predict_types(training: DataFrame, products: DataFrame) -> DataFrame:
    """Replace `title` with `predicted_type`, falling back to the most common type if no word is in the vocabulary.

    The model is a table applied with a join, so there is no limit on vocabulary size or the number of types.
    """
    columns = [name for name in products.columns if name != "title"]
    title_words = products.selectExpr(
        *columns, f"explode_outer({_TITLE_WORDS}) AS word"
    )
    scores = (
        look_up(title_words, fit_word_votes(training), ["word"])
        .groupBy(*columns, "vote")
        .agg(*aliased_columns(score="sum(weight)"))
    )
    most_common_type = (
        training.groupBy("product_type")
        .count()
        .selectExpr("min(struct(-count, product_type)).product_type")
    )
    return first_per_key(
        scores, ["product_id"], ["score DESC NULLS LAST", "vote"]
    ).select(
        *columns, F.coalesce("vote", most_common_type.scalar()).alias("predicted_type")
    )


def fill_product_types(products: DataFrame, folds: int = 5) -> DataFrame:
    """Predict types for unlabelled products, and for one `held_out` fold of labelled products to monitor accuracy."""
    with_title = products.filter("title IS NOT NULL")
    is_training = f"product_type IS NOT NULL AND product_id % {folds} != 0"
    to_predict = with_title.filter(f"NOT ({is_training})").selectExpr(
        "product_id", "product_type IS NOT NULL AS held_out", "title"
    )
    return predict_types(with_title.filter(is_training), to_predict)
