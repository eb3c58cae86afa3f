"""Operational reports over the corrected monthly fact.

The fact has one row per listing and month. Windows here are partitioned by
listing (at most one row per month each) or run on already aggregated
neighbourhood-month rows, so no window task ever holds a hot key's detail
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.dedup import latest_per_key
from staylake.operators.ranking import rank_within, top_k
from staylake.plans.analyses import trailing_months
from staylake.plans.marts import distinct_hosts
from staylake.plans.star import HORIZON_NIGHTS


def _month_index(c: str = "month_year"):
    return F.year(c) * 12 + F.month(c)


def listing_churn_by_month(fact_corrected: DataFrame) -> DataFrame:
    """New, continuing, returning and departed listings per month."""
    w = Window.partitionBy("listing_id").orderBy("month_year")
    present = fact_corrected.select("listing_id", "month_year").where(
        F.col("month_year").isNotNull()
    ).distinct()
    marked = present.select(
        "month_year",
        F.lag("month_year").over(w).alias("prev"),
        F.lead("month_year").over(w).alias("next"),
    )
    last_month = F.add_months("month_year", -1)
    following = F.add_months("month_year", 1)
    per_month = marked.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("prev").isNull()).alias("new_listings"),
        F.count_if(F.col("prev") == last_month).alias("continuing"),
        F.count_if(F.col("prev") < last_month).alias("returning"),
    )
    departures = (
        marked.where(F.col("next").isNull() | (F.col("next") > following))
        .groupBy(following.alias("month_year"))
        .agg(F.count(F.lit(1)).alias("departed"))
    )
    return per_month.join(departures, "month_year", "left").select(
        "month_year",
        "listings",
        "new_listings",
        "continuing",
        "returning",
        F.coalesce(F.col("departed"), F.lit(0)).cast("long").alias("departed"),
    )


def top_hosts_by_revenue(fact_corrected: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the highest trailing-year estimated revenue."""
    per_host = (
        fact_corrected.where(trailing_months(as_of) & F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
            F.count_distinct("listing_id").alias("listings"),
        )
        .where(F.col("estimated_revenue").isNotNull())
    )
    order = [F.col("estimated_revenue").desc(), F.col("host_id").asc()]
    best = top_k(per_host, order, k)
    # The window runs over the k rows left after the top-k, not the table.
    ranked = best.withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("revenue_rank", "host_id", "estimated_revenue", "listings")


def top_listings_per_neighbourhood(fact_corrected: DataFrame, as_of: dt.date, k: int = 3) -> DataFrame:
    """The highest-earning listings of each neighbourhood over the trailing year, ties kept."""
    per_listing = (
        fact_corrected.where(trailing_months(as_of) & F.col("listing_neighbourhood").isNotNull())
        .groupBy("listing_neighbourhood", "listing_id")
        .agg(F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"))
        .where(F.col("estimated_revenue").isNotNull())
    )
    ranked = rank_within(
        per_listing, ["listing_neighbourhood"], [F.col("estimated_revenue").desc()], k, "revenue_rank"
    )
    return ranked.select(
        "listing_neighbourhood", "listing_id", "estimated_revenue", F.col("revenue_rank").cast("int")
    )


def approx_price_quantiles(fact_corrected: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 95th percentile per neighbourhood and month.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error at
    most 1/accuracy of the group size) instead of every distinct price.
    """
    priced = fact_corrected.where(F.col("price").isNotNull() & F.col("month_year").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = priced.groupBy("listing_neighbourhood", "month_year").agg(
        F.count("price").alias("price_count"), q.alias("_q")
    )
    return agg.select(
        "listing_neighbourhood",
        "month_year",
        "price_count",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_distinct_hosts(fact_corrected: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct hosts and listings per neighbourhood.

    DataSketches HLL sketches keep at most 2^lg_config_k small registers per
    group whatever its size (relative error about 0.8% at the default), and
    count small groups exactly from their hash coupons, so the estimate stays
    within a few percent for every group, large or small.
    """
    return fact_corrected.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("host_id", lg_config_k)).alias("approx_hosts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", lg_config_k)).alias("approx_listings"),
    )


def neighbourhood_month_gaps(fact_corrected: DataFrame) -> DataFrame:
    """Calendar months missing inside each neighbourhood's first-to-last span.

    The months a neighbourhood has are bounded by the calendar span, not by
    its row count, so they are gathered per neighbourhood and compared with
    the full month sequence without a join.
    """
    per_area = (
        fact_corrected.where(F.col("listing_neighbourhood").isNotNull() & F.col("month_year").isNotNull())
        .groupBy("listing_neighbourhood")
        .agg(F.collect_set("month_year").alias("present"), F.min("month_year").alias("first"), F.max("month_year").alias("last"))
    )
    span = F.sequence(F.col("first"), F.col("last"), F.expr("interval 1 month"))
    return per_area.select(
        "listing_neighbourhood", F.explode(F.array_except(span, F.col("present"))).alias("missing_month")
    )


def listing_lifecycle(fact_corrected: DataFrame) -> DataFrame:
    """Per listing: first and last month, months present, gaps, still listed at the end."""
    dated = fact_corrected.where(F.col("month_year").isNotNull())
    end = dated.select(F.max("month_year")).scalar()
    per_listing = dated.groupBy("listing_id").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.count_distinct("month_year").alias("months_present"),
    )
    span = (F.months_between("last_month", "first_month").cast("long") + 1)
    return per_listing.select(
        "listing_id",
        "first_month",
        "last_month",
        "months_present",
        (span - F.col("months_present")).cast("long").alias("gap_months"),
        (F.col("last_month") == end).alias("still_listed"),
    )


def lga_monthly_occupancy(fact_corrected: DataFrame, bridge: DataFrame) -> DataFrame:
    """Booked and available nights and occupancy per LGA and month."""
    codes = bridge.select(F.col("name").alias("listing_neighbourhood"), "lga_code")
    counted = F.col("has_availability") & F.col("availability_30").between(0, HORIZON_NIGHTS)
    per_lga = (
        fact_corrected.groupBy("listing_neighbourhood", "month_year")
        .agg(F.count_if(counted).alias("active"), F.sum(F.when(counted, F.col("number_of_stays"))).alias("nights"))
        .join(codes, "listing_neighbourhood", "left")
        .groupBy("lga_code", "month_year")
        .agg(
            F.sum("active").alias("active_listings"),
            F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("booked_nights"),
        )
    )
    available = F.col("active_listings") * HORIZON_NIGHTS
    return per_lga.select(
        "lga_code",
        "month_year",
        "active_listings",
        "booked_nights",
        available.cast("long").alias("available_nights"),
        F.try_divide(F.col("booked_nights").cast("double"), F.nullif(available, F.lit(0)).cast("double")).alias("occupancy_rate"),
    )


def host_portfolio_monthly(fact_corrected: DataFrame) -> DataFrame:
    """Per host and month: listings, active listings, neighbourhoods and revenue."""
    return (
        fact_corrected.where(F.col("host_id").isNotNull())
        .select("host_id", "month_year", "listing_id", "has_availability", "listing_neighbourhood", "estimated_revenue")
        # Rows move once, for the distinct neighbourhoods and the sums alike.
        .repartition("host_id", "month_year")
        .groupBy("host_id", "month_year")
        .agg(
            # The corrected fact holds one row per listing and month, so the
            # distinct listings of a host-month are its rows: no second
            # distinct group (and no extra Expand projection) is needed.
            F.count("listing_id").alias("listings"),
            F.count_if("has_availability").alias("active_listings"),
            F.count_distinct("listing_neighbourhood").alias("neighbourhoods"),
            F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
        )
    )


def neighbourhood_rolling_stays(fact_corrected: DataFrame, months: int = 3) -> DataFrame:
    """Monthly stays per neighbourhood with a trailing calendar-month total."""
    monthly = (
        fact_corrected.where(F.col("month_year").isNotNull())
        .groupBy("listing_neighbourhood", "month_year")
        .agg(F.coalesce(F.sum("number_of_stays"), F.lit(0)).cast("long").alias("total_stays"))
    )
    w = (
        Window.partitionBy("listing_neighbourhood")
        .orderBy(_month_index())
        .rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "listing_neighbourhood",
        "month_year",
        "total_stays",
        F.sum("total_stays").over(w).cast("long").alias("rolling_3m_stays"),
    )


def review_scores_by_neighbourhood(latest: DataFrame) -> DataFrame:
    """Average review scores per neighbourhood over each listing's latest month."""
    scores = [
        "review_scores_rating",
        "review_scores_accuracy",
        "review_scores_cleanliness",
        "review_scores_checkin",
        "review_scores_communication",
        "review_scores_value",
    ]
    newest = latest_per_key(latest, ["listing_id"], ["month_year"], ["listing_neighbourhood", *scores])
    names = ["avg_rating", "avg_accuracy", "avg_cleanliness", "avg_checkin", "avg_communication", "avg_value"]
    return newest.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("review_scores_rating").alias("rated_listings"),
        *[F.avg(c).alias(n) for c, n in zip(scores, names)],
    )


def superhost_revenue_gap(fact_corrected: DataFrame, dim_host_monthly: DataFrame, bridge: DataFrame) -> DataFrame:
    """Revenue per active listing of superhost hosts against other hosts, per LGA and month.

    Each corrected fact row takes its host's superhost flag for that month and
    the LGA of its listing neighbourhood; rows whose flag is unknown or whose
    neighbourhood maps to no LGA are left out. Revenue per active listing is
    revenue over active listing-months, NULL with none; the gap is superhost
    minus other, NULL unless both exist.
    """
    flags = dim_host_monthly.select("host_id", "month_year", "host_is_superhost")
    codes = bridge.select(F.col("name").alias("listing_neighbourhood"), "lga_code")
    per_area = (
        fact_corrected.join(flags, ["host_id", "month_year"], "inner")
        .where(F.col("host_is_superhost").isNotNull())
        .groupBy("listing_neighbourhood", "month_year", "host_is_superhost")
        .agg(F.count_if("has_availability").alias("active"), F.sum("estimated_revenue").alias("revenue"))
    )
    superhost = F.col("host_is_superhost")

    def months(flag):
        return F.coalesce(F.sum(F.when(flag, F.col("active"))), F.lit(0))

    def per_active(flag):
        revenue = F.sum(F.when(flag, F.col("revenue"))).cast("double")
        return F.try_divide(revenue, F.nullif(months(flag), F.lit(0)).cast("double"))

    mapped = per_area.join(codes, "listing_neighbourhood", "inner").where(F.col("lga_code").isNotNull())
    agg = mapped.groupBy("lga_code", "month_year").agg(
        months(superhost).alias("superhost_active_listings"),
        months(~superhost).alias("other_active_listings"),
        per_active(superhost).alias("superhost_revenue_per_active_listing"),
        per_active(~superhost).alias("other_revenue_per_active_listing"),
    )
    return agg.withColumn(
        "revenue_gap",
        F.col("superhost_revenue_per_active_listing") - F.col("other_revenue_per_active_listing"),
    )


def occupancy_by_property_type(fact_with_types: DataFrame) -> DataFrame:
    """Booked and available nights and occupancy per listing type and month.

    Counted rows are active listing-months with availability within the
    30-night horizon, as for the LGA occupancy report; listing types come from
    each listing-month's own latest scrape.
    """
    counted = F.col("has_availability") & F.col("availability_30").between(0, HORIZON_NIGHTS)
    agg = fact_with_types.groupBy("property_type", "room_type", "month_year").agg(
        F.count_if(counted).alias("active_listings"),
        F.coalesce(F.sum(F.when(counted, F.col("number_of_stays"))), F.lit(0)).cast("long").alias("booked_nights"),
    )
    available = F.col("active_listings") * HORIZON_NIGHTS
    return agg.select(
        "property_type",
        "room_type",
        "month_year",
        "active_listings",
        "booked_nights",
        available.cast("long").alias("available_nights"),
        F.try_divide(F.col("booked_nights").cast("double"), F.nullif(available, F.lit(0)).cast("double")).alias(
            "occupancy_rate"
        ),
    )


def price_change_by_neighbourhood(latest: DataFrame) -> DataFrame:
    """Share of listings whose price changed since their previous month, per neighbourhood and month.

    Each listing-month (latest scrape) is compared with the same listing's
    latest earlier month present; NULL against a price counts as a change.
    The window is partitioned by listing, at most one row per month each.
    """
    w = Window.partitionBy("listing_id").orderBy("month_year")
    marked = latest.select(
        "listing_neighbourhood",
        "month_year",
        F.lag(F.lit(1)).over(w).isNotNull().alias("_compared"),
        (~F.col("price").eqNullSafe(F.lag("price").over(w))).alias("_changed"),
    )
    agg = marked.groupBy("listing_neighbourhood", "month_year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if("_compared").alias("compared_listings"),
        F.count_if(F.col("_compared") & F.col("_changed")).alias("price_changes"),
    )
    return agg.withColumn(
        "change_share",
        F.try_divide(
            F.col("price_changes").cast("double"),
            F.nullif(F.col("compared_listings"), F.lit(0)).cast("double"),
        ),
    )


def host_tenure_revenue(fact_corrected: DataFrame, dim_host_monthly: DataFrame) -> DataFrame:
    """Revenue per active listing by the whole years that hosts have been listed.

    Years are counted from the month of ``host_since`` to the row's month. They
    are NULL, a group of its own, where the host's start is unknown or lies later.
    """
    since = dim_host_monthly.select("host_id", "month_year", "host_since")
    months = _month_index() - _month_index("host_since")
    rows = fact_corrected.join(since, ["host_id", "month_year"], "left")
    agg = rows.groupBy(F.when(months >= 0, F.floor(months / 12).cast("int")).alias("tenure_years")).agg(
        distinct_hosts().alias("hosts"),
        F.count_if("has_availability").alias("active_listing_months"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
    )
    per_active = F.try_divide(F.col("estimated_revenue").cast("double"), F.col("active_listing_months").cast("double"))
    return agg.withColumn("revenue_per_active_listing", per_active)


def matched_listing_price_index(fact_corrected: DataFrame, bridge: DataFrame) -> DataFrame:
    """Monthly price index per LGA from listings that have a price in consecutive months.

    The monthly change is the geometric mean of the listings' price ratios, so
    listings that come or go don't move the index. It starts from 100.
    """
    by_month = Window.partitionBy("listing_id").orderBy("month_year")
    priced = fact_corrected.where((F.col("price") > 0) & F.col("month_year").isNotNull())
    ratio = F.ln(F.col("price").cast("double")) - F.ln(F.lag("price").over(by_month).cast("double"))
    consecutive = F.lag("month_year").over(by_month) == F.add_months("month_year", -1)
    pairs = priced.select("listing_neighbourhood", "month_year", F.when(consecutive, ratio).alias("ratio"))
    per_area = pairs.groupBy("listing_neighbourhood", "month_year").agg(F.count("ratio").alias("n"), F.sum("ratio").alias("change"))
    codes = bridge.where(F.col("lga_code").isNotNull()).select(F.col("name").alias("listing_neighbourhood"), "lga_code")
    per_lga = (
        per_area.where("n > 0")
        .join(codes, "listing_neighbourhood", "inner")
        .groupBy("lga_code", "month_year")
        .agg(F.sum("n").alias("matched_listings"), (F.sum("change") / F.sum("n")).alias("change"))
    )
    so_far = Window.partitionBy("lga_code").orderBy("month_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_lga.select(
        "lga_code",
        "month_year",
        "matched_listings",
        F.exp("change").alias("monthly_change"),
        (F.exp(F.sum("change").over(so_far)) * 100).alias("price_index"),
    )
