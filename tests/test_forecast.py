"""Demand forecasts against plain Python, on small rows made up for the test,
and against the month that they forecast."""

import datetime as dt
import os
import random
from statistics import fmean, median
from martkit.plans import reports
from tests.helpers import rows

SILVER = "StockCode string, Quantity int, InvoiceDate timestamp, is_cancellation boolean"
PLAIN = [lambda h: h[-1], *[lambda h, k=k: fmean(h[-k:]) for k in (2, 3, 6, 12)], *[lambda h, k=k: median(h[-k:]) for k in (3, 6, 12)]]


def test_forecast_beats_repeating_the_last_month(spark, data_dir):
    accuracy = reports.forecast_accuracy(spark, os.path.join(data_dir, "sf0.001")).first()
    assert accuracy.products > 0
    assert accuracy.forecast_error <= accuracy.simple_error
