"""Check that every query with a SQL equivalent returns exactly the same result as that SQL."""

import pytest
from pyspark.sql import DataFrameWriter

from clickreel.plans.registry import equivalent_sql

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_plan_is_scalable(plan):
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module", autouse=True)
def inspect_every_execution(spark):
    """Check the physical plans of write and collect actions for slow operators.

    Most of a query's work is written to intermediate tables, so it is absent from the final plan.
    """

    def with_plan_check(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            assert_plan_is_scalable(df._jdf.queryExecution().sparkPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "text"),
        type(spark.range(0)): ("collect", "toArrow"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_check(getattr(cls, name)))
        yield


@pytest.mark.parametrize(
    "statement",
    [
        pytest.param(
            statement, id=f"{name}-{dataset}", marks=pytest.mark.query(name, dataset)
        )
        for dataset in ("awkward", "sf0.001")
        for name, statement in equivalent_sql().items()
    ],
)
def test_query_matches_equivalent_sql(run, statement):
    run.assert_equals(statement)
    assert run.table.num_rows > 0
    assert_plan_is_scalable(run.plan)
