"""Cross-grain properties of the warehouse on the sf0.01 extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyvault.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.01"))


def test_revenue_agrees_across_grains(wh):
    flights = wh.fact_flights().agg(F.sum("total_revenue_usd")).first()[0]
    bookings = (wh.fact_bookings().where("is_active_booking = 1")
                .agg(F.sum("total_revenue_usd")).first()[0])
    routes = wh.route_summary().agg(F.sum("total_revenue_usd")).first()[0]
    assert flights == pytest.approx(bookings, rel=1e-9)
    assert flights == pytest.approx(routes, rel=1e-9)


def test_shares_sum_to_one(wh):
    s = wh.route_summary().agg(F.sum("revenue_share"), F.sum("capacity_share")).first()
    assert s[0] == pytest.approx(1.0, abs=1e-3) and s[1] == pytest.approx(1.0, abs=1e-3)


def test_keys_unique_in_marts(wh):
    for df, key in ((wh.fact_flights(), "flight_id"), (wh.fact_bookings(), "booking_id"),
                    (wh.customer_360(), "customer_id"), (wh.route_summary(), "route_id")):
        assert df.groupBy(key).count().where("count > 1").count() == 0
