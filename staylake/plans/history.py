"""Change history of listings and reference tables, and reports built on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.operators.scd2 import assert_unique_keys, empty_history, scd2_apply, scd2_from_periods
from staylake.sources.storage import table_location

LISTING_KEY = ("listing_id",)
LISTING_TRACKED = ("price", "availability_30", "number_of_reviews", "review_scores_rating")

G01_TRACKED = (
    "total_population_male",
    "total_population_female",
    "total_population_persons",
    "occupied_private_dwellings",
    "other_dwellings",
)
G02_TRACKED = (
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
)


def snapshot_listings(latest: DataFrame) -> DataFrame:
    """Listing history rebuilt from all months at once (one row per version)."""
    return scd2_from_periods(latest, LISTING_KEY, LISTING_TRACKED, "month_year")


class MonthlyHistory:
    """Listing history maintained one month at a time, resumable after a stop.

    State lives under ``location``:

    * ``applied_month=<month>/``: for each applied month, the versions that were
      open before it, as that month left them (still open, or closed at that
      month), plus the versions it opened. Written to a fresh folder per
      month, so a failed write never damages earlier months.
    * ``applied/``: one row per applied month, appended only after the
      month's folder is committed. It is the commit log: a month is applied
      exactly when it is listed here, and a rerun skips it.

    The history after month ``L`` is every version closed in a month up to
    ``L`` plus the open versions of month ``L``. Each month rewrites only the
    open versions (the current listings), never the closed past.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _month_path(self, month: dt.date) -> str:
        return f"{self.location}/applied_month={month.isoformat()}"

    def applied_months(self) -> list[dt.date]:
        try:
            rows = self.spark.read.parquet(f"{self.location}/applied").collect()
        except AnalysisException:
            return []
        return sorted({r.month for r in rows})

    def history(self) -> DataFrame | None:
        """The current history, or None before the first month."""
        months = self.applied_months()
        if not months:
            return None
        last = months[-1]
        state = self.spark.read.parquet(*[self._month_path(m) for m in months])
        closed = state.where(F.col("valid_to").isNotNull())
        open_now = self.spark.read.parquet(self._month_path(last)).where(
            F.col("valid_to").isNull()
        )
        columns = [*LISTING_KEY, *LISTING_TRACKED, "valid_from", "valid_to"]
        return closed.select(*columns).unionByName(open_now.select(*columns))

    def apply_month(self, month: dt.date, batch: DataFrame) -> bool:
        """Applies one month's batch; False when the month was applied before."""
        applied = self.applied_months()
        if month in applied:
            return False
        if applied and month < applied[-1]:
            raise ValueError(
                f"month {month} arrives after {applied[-1]}; rebuild the history instead"
            )
        batch = batch.select(*LISTING_KEY, *LISTING_TRACKED)
        assert_unique_keys(batch, LISTING_KEY)
        if applied:
            previous = self.spark.read.parquet(self._month_path(applied[-1])).where(
                F.col("valid_to").isNull()
            )
            previous = previous.select(*LISTING_KEY, *LISTING_TRACKED, "valid_from", "valid_to")
        else:
            previous = empty_history(batch, LISTING_KEY, LISTING_TRACKED, "date")
        updated = scd2_apply(previous, batch, LISTING_KEY, LISTING_TRACKED, month, check_keys=False)
        updated.write.mode("overwrite").parquet(self._month_path(month))
        log = self.spark.createDataFrame([(month,)], T.StructType([T.StructField("month", T.DateType())]))
        log.write.mode("append").parquet(f"{self.location}/applied")
        return True


def snapshot_listings_incremental(
    spark: SparkSession, latest: DataFrame, location: str, months: Sequence[dt.date] | None = None
) -> DataFrame:
    """Applies each month of ``latest`` in order to the history at ``location``.

    Months already applied are skipped, so a rerun, or a restart after a stop,
    continues where the last run committed.
    """
    state = MonthlyHistory(spark, location)
    if months is None:
        months = [r.month_year for r in latest.select("month_year").distinct().collect()]
    for month in sorted(months):
        state.apply_month(month, latest.where(F.col("month_year") == F.lit(month)))
    return state.history()


def apply_batches(
    spark: SparkSession,
    batches: Sequence[tuple[DataFrame, dt.datetime | str]],
    key: Sequence[str],
    tracked: Sequence[str],
    location: str,
) -> DataFrame:
    """History of a reference table after applying stamped batches in order.

    Each step is written to its own folder (``step=<n>``) and read back before
    the next, which cuts the lineage and leaves every intermediate history.
    A stamp given as text ('2021-05-01 00:00:00') is read in the session time
    zone, so the stored wall-clock time does not depend on the machine's zone.
    """
    history = None
    for n, (batch, at) in enumerate(batches):
        batch = batch.select(*key, *tracked)
        if history is None:
            history = empty_history(batch, key, tracked, "timestamp")
        step = scd2_apply(history, batch, key, tracked, at)
        path = f"{location.rstrip('/')}/step={n}"
        step.write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
    return history


def lga_codes_batch(silver_codes: DataFrame) -> DataFrame:
    """Snapshot input for LGA codes: exact repeated rows count once."""
    return silver_codes.distinct()


def lga_suburbs_batch(silver_suburbs: DataFrame) -> DataFrame:
    """Snapshot input for suburbs: one row per suburb, the smallest LGA name."""
    return silver_suburbs.groupBy("suburb_name").agg(F.min("lga_name").alias("lga_name"))


def history_location(spark: SparkSession, name: str) -> str:
    return table_location(spark, "history", name)


def listing_history_as_of(fact_corrected: DataFrame, history: DataFrame) -> DataFrame:
    """Each monthly fact row with the history version valid in its month.

    An equi-join on the listing with a validity-range condition; a listing has
    at most one version per month, so the join never fans out beyond that.
    """
    h = history.select(
        F.col("listing_id").alias("h_listing_id"),
        F.col("valid_from").alias("version_valid_from"),
        "valid_to",
        *[F.col(c).alias(f"hist_{c}") for c in LISTING_TRACKED],
    )
    f = fact_corrected.select("listing_id", "month_year")
    cond = (
        (f["listing_id"] == h["h_listing_id"])
        & (h["version_valid_from"] <= f["month_year"])
        & (h["valid_to"].isNull() | (f["month_year"] < h["valid_to"]))
    )
    return f.join(h, cond, "inner").select(
        "listing_id", "month_year", "version_valid_from", *[f"hist_{c}" for c in LISTING_TRACKED]
    )


def listing_price_changes(history: DataFrame) -> DataFrame:
    """Every price change between consecutive versions of a listing."""
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    prior = history.select(
        "listing_id",
        F.col("valid_from").alias("changed_on"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_previous"),
    )
    changed = prior.where(F.col("_has_previous") & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.try_divide(
        (F.col("new_price") - F.col("old_price")).cast("double") * 100.0,
        F.nullif(F.col("old_price"), F.lit(0)).cast("double"),
    )
    return changed.select("listing_id", "changed_on", "old_price", "new_price", pct.alias("pct_change"))


def superhost_transitions(dim_host_monthly: DataFrame) -> DataFrame:
    """Months in which a host gained or lost superhost status."""
    flagged = dim_host_monthly.where(F.col("host_is_superhost").isNotNull())
    w = Window.partitionBy("host_id").orderBy("month_year")
    prev = F.lag("host_is_superhost").over(w)
    marked = flagged.select(
        "host_id",
        "month_year",
        F.when(prev.isNull(), F.lit(None))
        .when(~prev & F.col("host_is_superhost"), F.lit("gained"))
        .when(prev & ~F.col("host_is_superhost"), F.lit("lost"))
        .alias("change"),
    )
    return marked.where(F.col("change").isNotNull())
