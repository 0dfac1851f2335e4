"""Landing jobs write typed tables once: a rerun adds nothing."""

from streamenrich.operators.landing import land_taps


def test_taps_are_shuffled_once(spark, odd_dir):
    landed, _ = land_taps(spark.read.parquet(f"{odd_dir}/step_taps.parquet"))
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
