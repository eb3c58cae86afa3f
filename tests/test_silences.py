"""Silent listings: the stream, stopped after every file, always equals looking at all files at once."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pandas as pd

from staylake.sources.tables import RawTables
from staylake.streaming.silences import SilenceProcessor, silent_listings


def silences(rows: list[tuple], least: int = 2) -> list[tuple]:
    number = lambda d: int(d[:4]) * 12 + int(d[5:7]) - 1
    date = lambda n: n if n is None else dt.date(n // 12, n % 12 + 1, 1)
    seen: dict[int, set] = {}
    for listing, day in rows:
        if listing is not None and day != "NaN":
            seen.setdefault(listing, set()).add(number(day))
    newest = max(m for months in seen.values() for m in months)
    found = []
    for listing, months in seen.items():
        for a, b in zip(sorted(months), [*sorted(months)[1:], None]):
            length = (b - 1 if b else newest) - a
            if length >= least:
                found.append((listing, date(a), length, date(b)))
    return sorted(found, key=lambda r: r[:2])


def test_stream_equals_looking_at_all_files(spark, sf001, scratch_dir):
    files = [
        [(1, "2020-05-03"), (2, "2020-05-03"), (3, "2020-05-03"), (3, "2020-05-03"), (None, "2020-05-03"), (4, "NaN")],
        [(1, "2020-06-03"), (2, "2020-06-03")],
        [(1, "2020-08-03"), (5, "2020-08-01")],
        [(3, "2020-07-31"), (1, "2020-08-03")],  # late: takes a reported silence back
        [(1, "2021-01-09"), (2, "2020-12-31"), (3, "2020-06-30")],
        [(5, "2021-01-01"), (6, "2019-02-01")],
    ]
    schema = RawTables(spark, sf001).listings.schema
    landed = []
    for n, rows in enumerate(files):
        table = [{"listing_id": a, "scraped_date": b, "scrape_id": n} for a, b in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in table], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        landed += rows
        found = silent_listings(spark, f"{scratch_dir}/landing", schema, f"{scratch_dir}/reports", f"{scratch_dir}/checkpoint")
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == silences(landed), n


def test_listings_of_a_group_share_state_and_timers():
    stored, timers = [], []
    state = SimpleNamespace(exists=lambda: bool(stored), get=lambda: stored[-1], update=stored.append)
    processor = SilenceProcessor(2)
    processor.init(SimpleNamespace(getValueState=lambda *_: state, listTimers=lambda: iter(timers), registerTimer=timers.append))
    for month in (24240, 24241):
        rows = pd.DataFrame({"listing_id": range(1000), "month": month})
        assert not list(processor.handleInputRows((0,), iter([rows[:500], rows[500:]]), None))
    assert len(stored) == len(timers) == 2
