"""Test the physical plan properties required to scale to large inputs."""

import re

from tests.llm.support import documents, table
from tillhouse.llm import decontamination, language, queries


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_language_filters_share_one_udf_evaluation_without_shuffle(spark):
    model = language.fit_languages(
        table(spark, "text string, lang string", [("tako mire", "aa")])
    )
    plan = get_executed_plan(
        language.filter_by_language(documents(spark, ["tako"]), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_scan_uses_single_codegen_stage_to_avoid_copying_words(spark, sample):
    windows_df = decontamination._build_benchmark_windows(
        queries.read_table(spark, sample, "benchmark"), 13
    )
    plan = get_executed_plan(
        decontamination._find_occurrences(
            queries.read_table(spark, sample, "documents"), windows_df
        )
    )
    codegen_stage_ids = re.findall(
        r"\*\((\d+)\) (?:BroadcastHashJoin|Generate posexplode)", plan
    )
    assert (
        len(codegen_stage_ids) == 3
        and len(set(codegen_stage_ids)) == 1
        and "Python" not in plan
    )


def test_contamination_query_does_not_shuffle_text(spark, sample, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    result_df = queries.benchmark_contamination(spark, sample)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        re.search("text#|row#", columns) for columns in shuffle_inputs
    )
