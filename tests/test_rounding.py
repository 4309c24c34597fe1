"""Exact-value rounding agrees with Python's round() on doubles."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.functions.rounding import round_exact


def _spark_round(spark, values, places):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = df.select("i", round_exact(F.col("x"), places).alias("r")).collect()
    return [r.r for r in sorted(rows, key=lambda r: r.i)]


def test_known_ties(spark):
    values = [1 / 32, 1 / 160, 3 / 160, 0.00625, 2.5e-5, -1 / 32, 0.0, -0.0]
    assert _spark_round(spark, values, 4) == [round(v, 4) for v in values]


def test_ratio_grid_matches_python(spark):
    values = [n / d for n in range(0, 121) for d in range(1, 161)]
    assert _spark_round(spark, values, 4) == [round(v, 4) for v in values]


def test_six_places_on_prices(spark):
    rng = random.Random(7)
    values = [rng.choice([-1, 1]) * rng.randint(0, 10**7) / 10**rng.randint(0, 7) / 1000.0 for _ in range(20000)]
    assert _spark_round(spark, values, 6) == [round(v, 6) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_random_doubles(spark, values):
    assert _spark_round(spark, values, 4) == [round(v, 4) for v in values]
