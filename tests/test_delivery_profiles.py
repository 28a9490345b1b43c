"""Profiles per delivery: estimates near exact counts, whatever the order of arrival."""

import datetime as dt

from martkit.plans import delivery_profiles as profiles
from martkit.plans.jobs import Warehouse
from tests.helpers import rows, write_feeds

DAYS = [dt.date(2026, m, 1) for m in (1, 2, 3)]


def made_up(changed=False):
    out = [(str(i % (900 + 200 * k)), [None, " ", "", "Peru", "Chad"][i % 5], day) for k, day in enumerate(DAYS) for i in range(1500)]
    return [(c, "Mali" if changed and d == DAYS[1] else land, d) for c, land, d in out]


def profile(wh):
    return {(r.ingestion_date, r.column_name): r[3:] for r in profiles.stored_profiles(wh).where("table_name = 'customer_snapshots'").collect()}


def test_late_and_repeated_deliveries_equal_profiling_all_at_once(spark, scratch):
    folder = write_feeds(spark, f"{scratch}/feeds", customers=made_up())
    wh = Warehouse(spark, f"{scratch}/mart")
    for day in (DAYS[2], DAYS[0], DAYS[1], DAYS[0]):
        profiles.profile_new(wh, folder, "customer_snapshots", [day])
    found = profile(wh)
    whole = {(r.ingestion_date, r.column_name): r[3:] for r in profiles.profile_deliveries(spark, folder).collect()}
    assert found == whole and len(found) == 6
    for k, day in enumerate(DAYS):
        n, blank, here, to_date = found[day, "CustomerID"]
        assert (n, blank) == (1500, 0)
        assert abs(here / (900 + 200 * k) - 1) < 0.05 and abs(to_date / (900 + 200 * k) - 1) < 0.05
        assert found[day, "Country"] == (1500, 900, 4, 4)  # empty text and a space are values, null is none


def test_only_the_named_delivery_is_profiled_again(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/mart")
    profiles.profile_new(wh, write_feeds(spark, f"{scratch}/a", customers=made_up()), "customer_snapshots")
    corrected = write_feeds(spark, f"{scratch}/b", customers=[r for r in made_up(changed=True) if r[2] == DAYS[1]])
    profiles.profile_new(wh, corrected, "customer_snapshots", [DAYS[1]])
    found = profile(wh)
    assert [found[d, "Country"] for d in DAYS] == [(1500, 900, 4, 4), (1500, 0, 1, 5), (1500, 900, 4, 5)]
    profiles.profile_new(wh, corrected, "customer_snapshots", [DAYS[2]])  # withdrawn
    assert {d for d, _ in profile(wh)} == set(DAYS[:2])


def test_empty_feeds_have_no_profiles(spark, scratch):
    assert rows(profiles.profile_deliveries(spark, write_feeds(spark, scratch))) == []
