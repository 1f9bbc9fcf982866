"""Exact percentiles against numpy's linear interpolation."""

import numpy as np
import pytest

from pdulens.operators.percentiles import exact_percentiles


@pytest.mark.parametrize("values", [
    [100.0, 200.0, 300.0, 400.0],
    [5.0],
    [1.5, 1.5, 1.5, 2.25, -3.0, 7.125, 7.125, 1000.5],
    list(np.round(np.random.default_rng(7).gamma(2.0, 80.0, 5000), 3)),
])
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    row = exact_percentiles(df, "x", (0.5, 0.95, 0.99), ["a", "b", "c"]).collect()[0]
    want = np.percentile(np.array(values), [50, 95, 99], method="linear")
    assert np.allclose([row.a, row.b, row.c], want, rtol=1e-12, atol=1e-9)


def test_empty_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = exact_percentiles(df, "x", (0.5,), ["a"]).collect()
    assert len(row) == 1 and row[0].a is None
