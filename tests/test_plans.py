"""Plan shape and composite jobs: no Python UDFs or Cartesian products, linked steps compose."""
from skyops.operators import checks, reports
from skyops.session import staged
from world import  world


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_checks_plan_without_python_or_cartesian_products(spark):
    snap = world(spark)
    frames = [reports.people_on_the_ground(snap), reports.people_in_the_air(snap), reports.route_summary(snap),
              checks.off_route_tickets(snap), checks.broken_routes(snap), reports.person_roles(snap)]
    for df in frames:
        plan = _physical(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_joined_unions_are_dealt_anew(spark):
    spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    part = staged(spark.range(100)).repartition(4, "id")
    plan = part.union(part).groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
