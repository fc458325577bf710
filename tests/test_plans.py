"""Physical-plan properties: no Python in cleaning, pruned scans, partition-independent results."""

from __future__ import annotations

from deskline.plans import cleaning
from deskline.plans.training import clean_ticket_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(clean_ticket_rows(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cleaning.clean_currency_job(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "financial_impact" in read and "short_description" not in read and "priority" not in read


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = sorted(map(tuple, cleaning.dedupe_ticket_texts(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, cleaning.dedupe_ticket_texts(spark, sf001).collect()))
        assert a == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
