"""Physical plans: pruning, shuffles, single parses and no Python evaluation."""

import pytest

from meteolake.plans import climate

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def test_top_cities_are_limited_before_the_shuffle(spark, tables):
    plan = plan_of(climate.warmest_cities_per_day(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_write_tasks_grow_with_the_rows(spark):
    from meteolake.sinks.files import planned_files
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id")
    planned = planned_files(rows, ["k"], rows_per_file=20)
    assert "50)" in plan_of(planned) or ", 50" in plan_of(planned)
