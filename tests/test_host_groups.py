"""Groups of hosts: planted ones are found, and chance doesn't make any."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from staylake import jobs
from staylake.plans.host_groups import hosts_run_together, propagate_labels

COLUMNS = (
    "listing_id long, host_id long, month_year date, price decimal(18,2), availability_30 int, listing_neighbourhood string,"
    " room_type string, host_name string, host_since date, host_neighbourhood string"
)


def months_of(rng, listing, host, name=None, since=None, calendar=None):
    """A year of one listing; made up for the test."""
    calendar = calendar or [(Decimal(rng.randint(50, 900)), rng.randint(0, 30)) for _ in range(12)]
    profile = (name or f"Host{host}", since or dt.date(2012, 1, 1) + dt.timedelta(rng.randint(0, 3000)), "MANLY")
    return [(listing, host, dt.date(2020, m + 1, 1), *calendar[m], "Manly", "Private room", *profile) for m in range(12)]


def test_planted_groups_are_found(spark):
    rng = random.Random(4)
    rows = [r for host in range(1000, 1600) for r in months_of(rng, host * 10, host)]
    # One listing passes from 1 to 2; 2 and 3 offer one room twice; 3 and 4 have one profile.
    handed = months_of(rng, 1, 1)
    rows += handed[:6] + months_of(rng, 1, 2)[6:]
    calendar = [(Decimal(100 + 7 * m), m) for m in range(12)]
    rows += months_of(rng, 2, 2, calendar=calendar) + months_of(rng, 3, 3, "Annabel", dt.date(2011, 1, 1), calendar[:9] + calendar[:3])
    rows += months_of(rng, 4, 4, " annabel", dt.date(2011, 1, 1))
    # 5 and 6 bear a company's name, sixty others pairs of common first names.
    rows += months_of(rng, 5, 5, "Seaview Stays") + months_of(rng, 6, 6, "SEAVIEW Stays")
    rows += [r for host in range(100, 160) for r in months_of(rng, host, host, f"{'ABCD'[host % 4]} & {'EFG'[host % 3]}")]
    # A common name, a calendar that never changes and rows without a host tie nobody.
    rows += [r for host in range(20, 60) for r in months_of(rng, host, host, "Ann", dt.date(2015, 5, 5), [(Decimal(90), 0)] * 12)]
    rows += [(listing, None, *r[2:]) for listing in (1, 77) for r in handed]
    found = []
    for parts in (3, 11):
        rng.shuffle(rows)
        found.append(sorted(map(tuple, hosts_run_together(spark.createDataFrame(rows, COLUMNS).repartition(parts)).collect())))
    planted = [(1, 1, 4, "listing"), (1, 2, 4, "calendar, listing"), (1, 3, 4, "calendar, profile"), (1, 4, 4, "profile"), (5, 5, 2, "name"), (5, 6, 2, "name")]
    assert found[0] == found[1] == planted


def test_heavier_ties_win(spark):
    """Two close groups of four with one weak tie between them stay two groups."""
    ties = [(h, "t", f"{g}{t}", 9) for g in (0, 4) for t in range(3) for h in range(g, g + 4)]
    ties += [(3, "t", "between", 1), (4, "t", "between", 1)]
    labels = propagate_labels(spark.createDataFrame(ties, "host_id long, kind string, trait string, weight long"))
    assert {r.host_id: r.label for r in labels.collect()} == {h: h // 4 * 4 for h in range(8)}


def test_no_listings(spark):
    assert hosts_run_together(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_whole_tables(spark, sf001):
    rows = jobs.hosts_run_together(spark, sf001).collect()
    assert len({r.host_id for r in rows}) == len(rows)
    assert all(r.group_hosts > 1 and r.group_id <= r.host_id for r in rows)
