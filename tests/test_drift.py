"""Distribution shifts against a plain computation."""

from __future__ import annotations

import random

from logward.operators.drift import distribution_shifts


def test_shifts_equal_a_plain_computation(spark):
    rng = random.Random(3)
    samples = {"bytes": [(float(rng.randrange(200_000)), rng.random() < 0.4) for _ in range(800)],
               "flag": [(float(rng.random() < 0.3), rng.random() < 0.5) for _ in range(300)],
               "gap": [(rng.choice([-999.0, 0.5, 3.0]), i % 3 == 0) for i in range(90)],
               "apart": [(5.0, False), (7.0, True)], "same": [(5.0, False), (5.0, True), (5.0, True)]}
    rows = [(name, value, after) for name, sample in samples.items() for value, after in sample]
    got = {r.feature: r for r in distribution_shifts(
        spark.createDataFrame(rows, "feature string, value double, after boolean"), ["feature"]).collect()}
    for name, sample in samples.items():
        old, new = ([v for v, after in sample if after is side] for side in (False, True))
        shift = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x, _ in sample)
        assert abs(got[name].shift - shift) < 1e-12
        assert abs(got[name].mean_before - sum(old) / len(old)) < 1e-6
        assert abs(got[name].mean_after - sum(new) / len(new)) < 1e-6
    assert (got["apart"].shift, got["same"].shift) == (1.0, 0.0)


def test_an_empty_period_has_no_mean_and_no_shift(spark):
    row = distribution_shifts(spark.createDataFrame([("f", 2.0, True)], "feature string, value double, after boolean"),
                              ["feature"]).first()
    assert (row.mean_before, row.mean_after, row["shift"]) == (None, 2.0, None)
