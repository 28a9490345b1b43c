"""Estimated reports stay inside their stated error bounds."""

import os

from martkit.plans import reports


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


def test_approx_distinct_profile_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_profile(spark, folder).collect()}
    exact = {("order_lines", r[0]): r[1] for r in reports.distinct_counts(spark, folder).collect()}
    for key, value in exact.items():
        assert _within(est[key], value), (key, est[key], value)


def test_approx_top_countries_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = reports.approx_top_countries_by_customers(spark, folder).collect()
    exact_all = {r[0]: r[1] for r in reports.top_countries_by_customers(spark, folder, k=1000).collect()}
    tenth = sorted(exact_all.values(), reverse=True)[min(9, len(exact_all) - 1)]
    returned = {r[0] for r in approx}
    for country, est in ((r[0], r[1]) for r in approx):
        assert _within(est, exact_all[country])
        assert exact_all[country] >= 0.9 * tenth
    for country, n in exact_all.items():
        if n > 1.1 * tenth:
            assert country in returned
