import re

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from lakeshape.plans import cleaning
from lakeshape.schema import LEGACY_LAYOUT


def test_clean_composite_matches_sql(spark, sf001):
    assert_same_rows(cleaning.clean_composite(spark, sf001), duck(sf001, cleaning.CLEAN_COMPOSITE_SQL))


def test_clean_holdout_matches_sql(spark, sf001):
    assert_same_rows(cleaning.clean_holdout(spark, sf001), duck(sf001, cleaning.CLEAN_HOLDOUT_SQL))


def test_clean_composite_decimal_matches_sql(spark, sf001):
    assert_same_rows(cleaning.clean_composite_decimal(spark, sf001),
                     duck(sf001, cleaning.CLEAN_COMPOSITE_DECIMAL_SQL))


def test_clean_has_no_nulls_and_one_scan(spark, sf001):
    df = cleaning.clean_composite(spark, sf001)
    nulls = df.select(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_generated_methods_are_small_enough_for_the_jit(spark):
    """The JVM only compiles methods of up to 8,000 bytes; larger ones stay interpreted."""
    shaped = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in LEGACY_LAYOUT.columns])
    code = spark._jvm.PythonSQLUtils.explainString(cleaning.cast_and_fill(shaped)._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
