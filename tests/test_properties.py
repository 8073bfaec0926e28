"""Property tests: the Spark expressions against plain-Python brute force."""

from __future__ import annotations

import csv
import io
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storefront.operators import histograms

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

field_text = st.text(alphabet='ab ,"xé', max_size=6)


def csv_line(fields: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2000), min_size=1, max_size=40))
def test_count_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([("m", v) for v in values], "metric string, value bigint")
    got = [(r["lower"], r["upper"], r["count"]) for r in histograms.count_histogram(df).orderBy("bin").collect()]
    m = max(max(values), 1)
    w = max(m // 20, 1)
    n = -(-m // w)
    want = []
    for b in range(n):
        lower, upper = b * w, (m if b == n - 1 else (b + 1) * w)
        inside = [v for v in values if lower <= v < upper or (b == n - 1 and v == upper)]
        want.append((lower, upper, len(inside)))
    assert got == want


money = st.decimals(min_value=Decimal("0"), max_value=Decimal("99999.99"), places=2)


@SETTINGS
@given(st.lists(money, min_size=1, max_size=40))
def test_equal_width_histogram_matches_exact_fractions(spark, values):
    df = spark.createDataFrame([("t", v) for v in values], "metric string, value decimal(28,2)")
    got = [r["count"] for r in histograms.equal_width_histogram(df).orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    if lo == hi:
        assert got == [len(values)]
        return
    counts = [0] * 20
    for v in values:
        b = min(int(Fraction(v - lo) * 20 // Fraction(hi - lo)), 19)
        counts[b] += 1
    assert got == counts
