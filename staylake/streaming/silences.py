"""Listings that go silent, reported while monthly files land.

Every listing has a state, the months it was seen in, and a timer. The timer
expires when the newest month of any listing shows that this one has been missing for too
long, so its silence is reported without another row of it. Listings are kept in groups: a
group's states are read and written at once, and listings last seen in the same month share a timer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from staylake.plans.silver import silver_listings_frame
from staylake.streaming.listings import read_landing, run_to_end

# Rows may be this late and still count. The watermark is this far behind the newest month.
LATENESS = dt.timedelta(days=3650)
# Groups of listings. A checkpoint keeps the number it began with in its state.
GROUPS = 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPORT = "listing_id long, version int, silences array<struct<last_seen:int,seen_again:int>>, newest int"


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_date(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


class SilenceProcessor(StatefulProcessor):
    """Keeps the months of a group's listings; reports all silences of a listing anew whenever they change."""

    def __init__(self, least: int):
        self.least = least

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Pairs of listing and month, and the listings whose time is up, as 64-bit integers.
        self.state = handle.getValueState("listings", "seen binary, silent binary, version int")

    def _load(self) -> tuple[pd.DataFrame, pd.Index, int]:
        seen, silent, version = self.state.get() if self.state.exists() else (b"", b"", 0)
        pairs = np.frombuffer(seen, np.int64).reshape(-1, 2)
        return pd.DataFrame(pairs, columns=["listing_id", "month"]), pd.Index(np.frombuffer(silent, np.int64)), version

    def _store(self, seen: pd.DataFrame, silent: pd.Index, version: int) -> None:
        self.state.update((seen.to_numpy(np.int64).tobytes(), silent.to_numpy(np.int64).tobytes(), version))

    def _gaps(self, seen: pd.DataFrame) -> pd.DataFrame:
        """The rows of ``seen``, sorted by listing and month, that a silence or nothing follows; ``again`` is the month after it."""
        again = seen["month"].shift(-1).where(seen["listing_id"].shift(-1) == seen["listing_id"])
        return seen.assign(again=again)[~(again - seen["month"] <= self.least)]

    def _report(self, listings: pd.Index, seen: pd.DataFrame, silent: pd.Index, version: int) -> pd.DataFrame:
        gaps = self._gaps(seen[seen["listing_id"].isin(listings)])
        gaps = gaps[gaps["again"].notna() | gaps["listing_id"].isin(silent)]
        silences: dict[int, list] = {i: [] for i in listings}
        for listing, month, again in gaps.itertuples(index=False):
            silences[listing].append({"last_seen": month, "seen_again": None if pd.isna(again) else int(again)})
        return pd.DataFrame({"listing_id": listings, "version": version, "silences": list(silences.values()), "newest": None})

    def _set_timers(self, last_seen: Iterable[int]) -> None:
        due = set()
        for number in last_seen:
            year, month = divmod(int(number) + self.least, 12)
            due.add(int((dt.datetime(year, month + 1, 1, tzinfo=dt.timezone.utc) - LATENESS).timestamp() * 1000))
        for timer in due.difference(self.handle.listTimers()):
            self.handle.registerTimer(timer)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        old, silent, version = self._load()
        both = pd.concat([old, *[r[["listing_id", "month"]].drop_duplicates() for r in rows]], ignore_index=True).drop_duplicates()
        new = both.loc[len(old) :]
        if new.empty:
            return
        seen = both.sort_values(["listing_id", "month"], ignore_index=True)
        last = new.groupby("listing_id")["month"].max()
        moved = last[~(last <= old.groupby("listing_id")["month"].max().reindex(last.index))]
        self._set_timers(moved.unique())
        gaps = pd.concat([self._gaps(old), self._gaps(seen)]).dropna()
        changed = last.index[last.index.isin(silent) | last.index.isin(gaps["listing_id"])]
        silent = silent.difference(moved.index)
        self._store(seen, silent, version + 1)
        if len(changed):
            yield self._report(changed, seen, silent, version + 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        seen, silent, version = self._load()
        # All timers that are due by now count at once; the others then find nothing to report.
        now = dt.datetime.fromtimestamp(timerValues.getCurrentWatermarkInMs() / 1000, dt.timezone.utc) + LATENESS
        last = seen[seen["listing_id"] != seen["listing_id"].shift(-1)]
        expired = pd.Index(last["listing_id"][last["month"] + self.least <= now.year * 12 + now.month - 1]).difference(silent)
        if len(expired):
            silent = silent.union(expired)
            self._store(seen, silent, version + 1)
            yield self._report(expired, seen, silent, version + 1)

    def close(self) -> None:
        pass


def silent_listings(
    spark: SparkSession, landing: str, schema: StructType, location: str, checkpoint: str, fmt: str = "parquet", least_months: int = 2
) -> DataFrame:
    """Silences of listings over all files landed so far, one row each.

    A silence is a run of at least ``least_months`` months without a listing that was seen before. It ends when the listing
    is seen again, or else with the newest month of any listing. Late rows count in their own month, and take back
    or shorten what was reported. Rows without a date are ignored.

    Each micro-batch writes its reports to ``location/batch=<id>``; a replayed batch writes the same
    folder again. A listing's latest report holds.
    """
    dated = silver_listings_frame(read_landing(spark, landing, schema, fmt)).where(F.col("scraped_date").isNotNull())
    group = F.pmod(F.xxhash64("listing_id"), F.lit(GROUPS)).cast("int").alias("listing_group")
    seen = dated.select(group, "listing_id", _month_number("scraped_date").alias("month"), F.expr("timestamp(trunc(scraped_date, 'month')) + interval 12 hours").alias("at"))
    reports = (
        seen.withWatermark("at", f"{LATENESS.days} days")
        .groupBy("listing_group")
        .transformWithStateInPandas(SilenceProcessor(least_months), StructType.fromDDL(REPORT), "append", "eventTime")
    )
    months = dated.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(REPORT)[:3]], _month_number("scraped_date").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store with timers
    try:
        query = (
            reports.union(months).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start()
        )
        run_to_end(query)
    finally:
        spark.conf.set(STATE_STORE, before)
    return read_silences(spark, location)


def read_silences(spark: SparkSession, location: str) -> DataFrame:
    """The silences as last reported under ``location``."""
    reported = spark.read.schema(StructType.fromDDL(REPORT)).parquet(location)
    newest = F.lit(reported.agg(F.max("newest")).first()[0])
    latest = reported.where("listing_id IS NOT NULL").groupBy("listing_id").agg(F.max_by("silences", "version").alias("silences"))
    silences = latest.select("listing_id", F.inline("silences"))
    months = F.coalesce(F.col("seen_again") - 1, newest) - F.col("last_seen")
    return silences.select("listing_id", _month_date("last_seen").alias("last_seen"), months.alias("silent_months"), _month_date("seen_again").alias("seen_again"))
