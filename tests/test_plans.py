"""Plan shapes: no Python UDFs, no shuffle where none is needed, no single-task exchange of table rows."""

from __future__ import annotations

from strata.plans import gold, reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_sales_is_one_projection_without_shuffle(spark, tiny_dir):
    plan = _plan(silver.silver_sales_job(spark, tiny_dir))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_newest_customer_is_limited_before_the_shuffle(spark, tiny_dir):
    plan = _plan(silver.silver_customers_job(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_gold_and_reports_avoid_python_and_single_partition_exchanges(spark, tiny_dir):
    s = gold.SilverFrames.from_folder(spark, tiny_dir)
    frames = [
        gold.dim_customers(s.customers, s.demographics, s.locations),
        gold.dim_products(s.catalogue, s.categories),
        gold.fact_sales_job(spark, tiny_dir),
        reports.sales_by_month_category_country(s),
        reports.order_summary(s.sales),
    ]
    for df in frames:
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-partition offsets of a numbering (one row per range partition) may meet in one task.
                assert "keys=[_seq_pid" in lines[i + 1], "\n".join(lines)
        assert not any("ArrowEvalPython" in x or "BatchEvalPython" in x for x in lines)
