"""The log stored by month, and buyers stored by day."""

from __future__ import annotations

import datetime as dt
import tempfile

from storefront.operators.buyers import buyers_in_ranges, store_daily_buyers
from storefront.schema import RAW_LOG_SCHEMA
from storefront.sources.log_store import MonthlyLog
from storefront.sources.tables import event_log, raw_log


def _raw(spark, rows):
    """Raw log rows from (time text, user, product)."""
    return spark.createDataFrame([(t, "purchase", product, None, None, None, None, user, None) for t, user, product in rows], RAW_LOG_SCHEMA)


def _files_read(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()


OCTOBER, NOVEMBER = "2019-10-05 10:00:00 UTC", "2019-11-05 10:00:00 UTC"


def test_merging_keeps_the_richer_side_of_equal_rows(spark):
    store = MonthlyLog(tempfile.mkdtemp(prefix="months-") + "/log", groups=4)
    assert store.read(spark).count() == 0
    first = [(OCTOBER, 1, 1)] * 2 + [(NOVEMBER, None, 1), ("N/A", 5, 1), (None, 5, None)]
    late = [(OCTOBER, 1, 1)] * 3 + [("N/A", 5, 1), ("N/A", 6, 1), (OCTOBER, 2, None)]
    store.merge(spark, _raw(spark, first))
    for _ in range(2):  # the second time adds nothing
        store.merge(spark, _raw(spark, late))
        got = {r.month: (r.rows, r.users, r.first_t) for r in store.months(spark).collect()}
        assert got == {
            "2019-10": (4, 2, dt.datetime(2019, 10, 5, 10)),
            "2019-11": (1, 0, dt.datetime(2019, 11, 5, 10)),
            None: (3, 2, None),
        }
    store.merge(spark, _raw(spark, []))
    assert store.read(spark).count() == 8


def test_questions_about_a_month_or_user_skip_files(spark, small_dir):
    store = MonthlyLog(tempfile.mkdtemp(prefix="months-") + "/log")
    log = raw_log(spark, small_dir)
    store.merge(spark, log)
    everything = _files_read(store.read(spark))
    month = store.read(spark).where("month = '2019-12'")
    assert _files_read(month) < everything / 4
    assert month.count() == event_log(log).where("month = '2019-12'").count()
    user = log.where("user_id is not null").first().user_id
    assert _files_read(store.of_user(spark, user)) < everything / 8
    assert store.of_user(spark, user).count() == log.where(log.user_id == user).count()


def test_buyers_of_several_days_count_once(spark):
    path = tempfile.mkdtemp(prefix="buyers-") + "/days"
    first = [(OCTOBER, user, 1) for user in range(3000)] + [(OCTOBER, 1, 2)] * 3 + [(OCTOBER, None, 3), (OCTOBER, 4, None), ("N/A", 4, 4)]
    late = [(NOVEMBER, user, 1) for user in range(2000, 5000)] + [(OCTOBER, 2, 2), (OCTOBER, 1, 2)]
    for rows in (first, late, late):
        store_daily_buyers(event_log(_raw(spark, rows)), path)
    october, november = dt.date(2019, 10, 5), dt.date(2019, 11, 5)
    ranges = [("both", october, november), ("later", november, november), ("none", dt.date(2019, 12, 1), dt.date(2019, 12, 2))]
    found = buyers_in_ranges(spark, path, spark.createDataFrame(ranges, "name string, from_date date, to_date date"))
    got = {(r.name, r.product_id): r.buyers for r in found.collect()}
    true = {("both", 1): 5000, ("later", 1): 3000, ("both", 2): 2}
    assert got.keys() == true.keys()
    assert all(abs(got[key] - number) <= 0.05 * number for key, number in true.items())


def test_buyers_by_range_of_the_log(spark, sf_dir):
    from storefront.plans.jobs import product_buyers_by_range

    log = event_log(raw_log(spark, sf_dir)).where("event_type = 'purchase' and user_id is not null and product_id is not null and date is not null")
    buyers: dict = {}
    for month, product, user in log.select("month", "product_id", "user_id").distinct().collect():
        buyers.setdefault((month, product), set()).add(user)
    months, true = sorted({m for m, _ in buyers}), {}
    for first in months:
        for last in months:
            for (month, product), users in buyers.items():
                if first <= month <= last:
                    true.setdefault((first, last, product), set()).update(users)
    got = {tuple(r)[:3]: r.buyers for r in product_buyers_by_range(spark, sf_dir).collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[key] - len(users)) <= 0.05 * len(users) for key, users in true.items())
