"""Approximate summaries stay within their error bounds of exact answers."""

import numpy as np
from pyspark.sql import functions as F
from eventfold.plans.sketches import landing_delay_quantiles


def test_delay_quantiles_are_close_in_value(spark):
    """Made-up delays: wide gaps between neighbours, negative ones, and all of them zero."""
    micros = {"wide": [int(1.5 ** i) for i in range(1, 60)], "early": [-(3 ** i) for i in range(1, 30)] + [5], "none": [0] * 7}
    rows = [(k, d) for k, values in micros.items() for d in values]
    events = (spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "position long, type string, delay long")
              .select("position", "type", F.timestamp_micros(F.lit(10 ** 15)).alias("created_at"),
                      F.timestamp_micros(F.col("delay") + 10 ** 15).alias("landed_at")))
    got = {r.type: r for r in landing_delay_quantiles(events).collect()}
    assert set(got) == set(micros)
    for name, values in micros.items():
        for percent in (50, 90, 99):
            exact = sorted(values)[-(-percent * len(values) // 100) - 1] / 1e6
            assert np.isclose(got[name][f"p{percent}"], exact, rtol=0.021, atol=0)
