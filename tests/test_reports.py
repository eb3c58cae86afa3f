"""Reports without reference SQL, checked against brute force or their laws."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import insights
from staylake.plans.models import Models


def test_churn_law_and_brute_force(spark, sf001):
    fact = Models(spark, sf001).fact_corrected
    got = {r.month_year: r for r in insights.listing_churn_by_month(fact).collect()}
    present = defaultdict(set)
    for r in fact.select("listing_id", "month_year").collect():
        present[r.month_year].add(r.listing_id)
    months = sorted(present)
    seen = set()
    for m in months:
        prev_m = (m.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        prev = present.get(prev_m, set())
        now = present[m]
        row = got[m]
        assert row.listings == len(now)
        assert row.new_listings == len(now - seen)
        assert row.continuing == len(now & prev)
        assert row.returning == len((now - prev) & seen)
        assert row.departed == len(prev - now)
        assert row.new_listings + row.continuing + row.returning == row.listings
        seen |= now


def test_approximate_counts_within_five_percent(spark, sf001):
    fact = Models(spark, sf001).fact_corrected
    exact = {
        r.listing_neighbourhood: r
        for r in fact.groupBy("listing_neighbourhood")
        .agg(F.count_distinct("host_id").alias("h"), F.count_distinct("listing_id").alias("l"))
        .collect()
    }
    for r in insights.approx_distinct_hosts(fact).collect():
        e = exact[r.listing_neighbourhood]
        assert abs(r.approx_hosts - e.h) <= 0.05 * e.h
        assert abs(r.approx_listings - e.l) <= 0.05 * e.l


def test_price_quantiles_are_group_prices_near_rank(spark, sf001):
    fact = Models(spark, sf001).fact_corrected
    prices = defaultdict(list)
    for r in fact.where("price is not null").select("listing_neighbourhood", "month_year", "price").collect():
        prices[(r.listing_neighbourhood, r.month_year)].append(r.price)
    import math

    for r in insights.approx_price_quantiles(fact).collect():
        values = sorted(prices[(r.listing_neighbourhood, r.month_year)])
        n = len(values)
        assert r.price_count == n
        slack = math.ceil(0.01 * n)
        for q, v in zip((0.25, 0.5, 0.75, 0.95), (r.p25, r.p50, r.p75, r.p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack
        assert r.p25 <= r.p50 <= r.p75 <= r.p95


def test_month_gaps_and_rolling_stays(spark, sf001):
    fact = Models(spark, sf001).fact_corrected
    months = defaultdict(set)
    stays = defaultdict(int)
    for r in fact.select("listing_neighbourhood", "month_year", "number_of_stays").collect():
        months[r.listing_neighbourhood].add(r.month_year)
        stays[(r.listing_neighbourhood, r.month_year)] += r.number_of_stays or 0
    expected_gaps = set()
    for area, ms in months.items():
        if area is None:
            continue
        m = min(ms)
        while m <= max(ms):
            if m not in ms:
                expected_gaps.add((area, m))
            m = (m + dt.timedelta(days=32)).replace(day=1)
    got = {(r.listing_neighbourhood, r.missing_month) for r in insights.neighbourhood_month_gaps(fact).collect()}
    assert got == expected_gaps
    for r in insights.neighbourhood_rolling_stays(fact).collect():
        total = 0
        m = r.month_year
        for _ in range(3):
            total += stays.get((r.listing_neighbourhood, m), 0)
            m = (m.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        assert r.total_stays == stays[(r.listing_neighbourhood, r.month_year)]
        assert r.rolling_3m_stays == total


def test_history_reports(spark, sf001):
    as_of = jobs.listing_history_as_of(spark, sf001)
    assert as_of.count() == Models(spark, sf001).fact_corrected.count()
    changes = jobs.listing_price_changes(spark, sf001).collect()
    assert all(not (c.old_price == c.new_price) for c in changes)
    variants = jobs.host_name_variants(spark, sf001).collect()
    assert variants and all(1 <= v.normalized_variants <= v.raw_variants for v in variants)


def test_host_name_variants_brute_force(spark, data_root):
    import unicodedata

    source = f"{data_root}/odd"
    silver = Models(spark, source).silver_listings
    names = defaultdict(set)
    for r in silver.where("host_id is not null").select("host_id", "host_name").distinct().collect():
        names[r.host_id].add(r.host_name)
    expected = {}
    for host, raw in names.items():
        if len(raw) > 1:
            folded = {" ".join(unicodedata.normalize("NFKC", n).casefold().split()) for n in raw}
            expected[host] = (len(raw), len(folded))
    got = {r.host_id: (r.raw_variants, r.normalized_variants) for r in jobs.host_name_variants(spark, source).collect()}
    assert got == expected and got


def test_preview_rows_come_from_input(spark, sf001):
    from collections import Counter

    preview = [tuple(r) for r in jobs.preview_raw_listings(spark, sf001).collect()]
    assert len(preview) == 10
    raw = Counter(tuple(r) for r in Models(spark, sf001).raw.listings.collect())
    assert not Counter(preview) - raw


def test_latest_pick_does_not_depend_on_partitioning(spark, data_root):
    # The odd tables hold differing rows for one listing and scrape run.
    from staylake.plans import star

    silver = Models(spark, f"{data_root}/odd").silver_listings
    picks = [
        sorted(map(repr, star.latest_scrape_per_listing_month(frame).collect()))
        for frame in (silver, silver.repartition(3), silver.repartition(17, "host_id"))
    ]
    assert picks[0] == picks[1] == picks[2]
