"""Physical plan shape: pruned scans, no Python in reports, distributed top-k."""

from ordersieve.operators.ranking import rank_within_key
from ordersieve.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf001):
    plan = _plan(jobs.revenue_by_country(spark, sf001))
    assert "ReadSchema: struct<country_code:string,amount:double>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "HashAggregate" in plan


def test_recent_orders_is_a_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.recent_orders(spark, sf001))


def test_approved_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.approved_revenue_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,APPROVED)" in plan


def test_rank_within_key_equals_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5000).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 101).alias("t"),
                                  F.col("id").alias("seq"))
    df = df.unionByName(spark.range(3000).select(F.lit(None).cast("long").alias("k"), F.col("id").alias("t"),
                                                 (F.col("id") + 10_000).alias("seq")))
    got = rank_within_key(df, ["k"], ["t", "seq"], "rank")
    ref = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("t", "seq")))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0
