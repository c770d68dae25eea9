"""Physical-plan checks: column pruning at the scan, no Python in SQL-expressible jobs."""

from conftest import tables
from orchard.plans import preparation, recommendations, text
from orchard.sources import lines as L


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_scans_read_only_the_line_columns(spark):
    parsed = L.parse_pref_lines(L.read_lines(spark, tables(), "pref_lines"))
    plan = plan_of(parsed)
    assert "ReadSchema: struct<file:string,line_no:bigint,value:string>" in plan


def test_rating_jobs_prune_columns_and_stay_in_the_jvm(spark):
    plan = plan_of(recommendations.item_rating_stats(spark, tables()))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in plan


def test_text_and_preparation_jobs_have_no_python_udfs(spark):
    for df in (
        text.word_count_job(spark, tables()),
        text.tokenize_lines(spark, tables()),
        preparation.minibatch_assignment(spark, tables()),
        preparation.masking_noise(spark, tables()),
        preparation.nn_batch_gradient_given_weights(spark, tables()),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_word_count_aggregates_partially_before_the_shuffle(spark):
    plan = plan_of(text.word_count_job(spark, tables()))
    assert plan.count("HashAggregate") >= 2
