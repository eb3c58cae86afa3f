"""Monthly marts over the star schema.

As-written marts join the fact to *every* dimension row of a host (and, for
property types, of a listing), so a fact row counts once per matching
dimension row. Rather than materialising that fan-out, the host dimension is
first reduced to one row per host carrying its multiplicity ``k`` (rows) and
``k_super`` (rows flagged superhost); each fact row then joins one host row and
every measure is weighted by ``k``. Counts, sums, means and the interpolated
median (``percentile`` with a frequency) come out exactly as over the
fanned-out rows, while the shuffle carries each fact row once. A management
host with a large share of rows and many attribute variants therefore costs
no extra data movement.

Corrected marts join one host row per (host, month) and need no weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.trends import period_change


def distinct_hosts() -> Column:
    """Distinct hosts of a group, counted by their inverted ids.

    A count of ``host_id`` itself would reuse the partitioning of the join
    before it, and adaptive execution couldn't split a hot host in that join.
    """
    return F.count_distinct(F.bitwise_not("host_id"))


def _active() -> Column:
    return F.col("has_availability")


def _inactive() -> Column:
    return ~F.col("has_availability")


MART_METRICS = (
    "active_listings",
    "inactive_listings",
    "total_listings",
    "min_price",
    "max_price",
    "median_price",
    "avg_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_review_scores_rating",
    "total_stays",
    "avg_estimated_revenue_per_active_listing",
    "pct_change_active_listings",
    "pct_change_inactive_listings",
)


def host_multiplicity(dim_host: DataFrame) -> DataFrame:
    """One row per host: how many dimension rows it has, and how many say superhost."""
    return dim_host.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("host_is_superhost")).alias("k_super"),
    )


def _weighted_mean(value: Column, weight: Column, when: Column | None = None) -> Column:
    """Mean of ``value`` over rows repeated ``weight`` times (NULL values skipped)."""
    cond = value.isNotNull() if when is None else (value.isNotNull() & when)
    total = F.sum(F.when(cond, value * weight))
    count = F.sum(F.when(cond, weight))
    return F.try_divide(total.cast("double"), count.cast("double"))


def _weighted_sum(value: Column, weight: Column, when: Column | None = None) -> Column:
    cond = F.lit(True) if when is None else when
    return F.sum(F.when(cond, value * weight))


def weighted_mart_aggregates(weight: Column, revenue_rows: Column | None) -> list[Column]:
    """Mart measures over rows that stand for ``weight`` identical joined rows.

    ``revenue_rows`` limits the revenue mean (None: all rows with a revenue).
    """
    price = F.col("price")
    return [
        F.coalesce(_weighted_sum(weight, F.lit(1), _active()), F.lit(0))
        .cast("long")
        .alias("active_listings"),
        F.coalesce(_weighted_sum(weight, F.lit(1), _inactive()), F.lit(0))
        .cast("long")
        .alias("inactive_listings"),
        F.sum(weight).cast("long").alias("total_listings"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.percentile(price, F.lit(0.5), weight).alias("median_price"),
        _weighted_mean(price, weight).alias("avg_price"),
        distinct_hosts().alias("distinct_hosts"),
        F.sum("k_super_row").alias("_superhost_rows"),
        _weighted_mean(F.col("review_scores_rating"), weight).alias("avg_review_scores_rating"),
        _weighted_sum(F.col("number_of_stays"), weight, _active()).cast("long").alias("total_stays"),
        _weighted_mean(F.col("estimated_revenue"), weight, revenue_rows).alias(
            "avg_estimated_revenue_per_active_listing"
        ),
    ]


def _finish(agg: DataFrame, keys: Sequence[str], mask_null_keys: bool, extra=()) -> DataFrame:
    trended = period_change(
        agg,
        keys,
        "month_year",
        ["active_listings", "inactive_listings"],
        mask_null_keys=mask_null_keys,
    )
    return trended.select(*keys, "month_year", *MART_METRICS, *extra)


def _as_written_rate() -> Column:
    # Superhost rows over distinct hosts in integer division, times 100.
    return (F.expr("cast(_superhost_rows as long) div distinct_hosts") * 100).cast("long")


def mart_listing_neighbourhood(fact: DataFrame, host_rows: DataFrame) -> DataFrame:
    """Neighbourhood x month metrics over fact rows joined to every host dimension row.

    ``host_rows`` is :func:`host_multiplicity` of the host dimension.
    """
    keys = ["listing_neighbourhood"]
    joined = fact.join(host_rows, "host_id", "inner").withColumn(
        "k_super_row", F.col("k_super")
    )
    agg = joined.groupBy(*keys, "month_year").agg(
        *weighted_mart_aggregates(F.col("k"), revenue_rows=None)
    )
    agg = agg.withColumn("superhost_rate", _as_written_rate())
    return _finish(agg, keys, mask_null_keys=True)


def mart_property_type(
    fact: DataFrame, dim_property_type: DataFrame, host_rows: DataFrame
) -> DataFrame:
    """Property type x room type x capacity x month metrics, as written.

    Each fact row meets every property-type row of its listing (those rows
    decide the group) and every host row of its host (a weight).
    """
    keys = ["property_type", "room_type", "accommodates"]
    joined = (
        fact.join(dim_property_type, "listing_id", "inner")
        .join(host_rows, "host_id", "inner")
        .withColumn("k_super_row", F.col("k_super"))
    )
    agg = joined.groupBy(*keys, "month_year").agg(
        *weighted_mart_aggregates(F.col("k"), revenue_rows=_active())
    )
    agg = agg.withColumn("superhost_rate", _as_written_rate())
    return _finish(agg, keys, mask_null_keys=True)


def corrected_months(fact: DataFrame, dim_host_monthly: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mart measures per ``groups`` and month, from rows that are one per listing and month.

    Rows are first added up by price, so the median is taken over few rows.
    Hosts are counted apart: beside the other measures, Spark would repeat all rows for them.
    """
    keys = [*groups, "month_year"]
    hosts = dim_host_monthly.select("host_id", "month_year", "host_is_superhost")
    by_price = fact.join(hosts, ["host_id", "month_year"], "inner").groupBy(*keys, "price").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_active()).alias("_active"),
        F.count_if(_inactive()).alias("_inactive"),
        F.sum("price").alias("_price"),
        F.count("price").alias("_prices"),
        F.sum("review_scores_rating").alias("_score"),
        F.count("review_scores_rating").alias("_scores"),
        F.sum(F.when(_active(), F.col("number_of_stays"))).alias("_stays"),
        F.sum("estimated_revenue").alias("_revenue"),
        F.count("estimated_revenue").alias("_revenues"),
    )

    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))

    measures = by_price.groupBy(*keys).agg(
        F.sum("_active").alias("active_listings"),
        F.sum("_inactive").alias("inactive_listings"),
        F.sum("_rows").alias("total_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.percentile(F.col("price"), F.lit(0.5), F.col("_rows")).alias("median_price"),
        mean("_price", "_prices").alias("avg_price"),
        mean("_score", "_scores").alias("avg_review_scores_rating"),
        F.sum("_stays").cast("long").alias("total_stays"),
        mean("_revenue", "_revenues").alias("avg_estimated_revenue_per_active_listing"),
        F.sum("_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
    )
    met = fact.select(*keys, "host_id").join(hosts, ["host_id", "month_year"], "inner")
    renamed = [F.col(k).alias(f"_{k}") for k in keys]
    counted = (
        met.groupBy(*renamed, "host_id").agg(F.max("host_is_superhost").alias("_superhost"))
        .groupBy(*[f"_{k}" for k in keys])
        .agg(F.count("host_id").alias("distinct_hosts"), F.count_if("_superhost").alias("_superhost_hosts"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rate = F.try_divide(F.col("_superhost_hosts").cast("double") * 100.0, F.col("distinct_hosts").cast("double"))
    return measures.join(counted, same, "inner").select(*measures.columns, "distinct_hosts", rate.alias("superhost_rate"))


def neighbourhood_months(fact_corrected: DataFrame, dim_host_monthly: DataFrame) -> DataFrame:
    """The corrected neighbourhood metrics that depend on one month's rows alone."""
    return corrected_months(fact_corrected, dim_host_monthly, ["listing_neighbourhood"])


def with_neighbourhood_changes(months: DataFrame) -> DataFrame:
    """The corrected neighbourhood mart from :func:`neighbourhood_months` of all months."""
    return _finish(months, ["listing_neighbourhood"], mask_null_keys=False, extra=["estimated_revenue"])


def mart_listing_neighbourhood_corrected(
    fact_corrected: DataFrame, dim_host_monthly: DataFrame
) -> DataFrame:
    """Neighbourhood x month metrics with one host row per month and no fan-out."""
    return with_neighbourhood_changes(neighbourhood_months(fact_corrected, dim_host_monthly))


def mart_property_type_corrected(
    fact_with_types: DataFrame, dim_host_monthly: DataFrame
) -> DataFrame:
    """Property type metrics from each listing-month's own attributes, no fan-out.

    ``fact_with_types`` is the corrected fact carrying property_type,
    room_type and accommodates of the same latest-scrape row.
    """
    keys = ["property_type", "room_type", "accommodates"]
    agg = corrected_months(fact_with_types, dim_host_monthly, keys)
    return _finish(agg, keys, mask_null_keys=False, extra=["estimated_revenue"])


def mart_host_neighbourhood(
    fact: DataFrame, dim_host: DataFrame, dim_neighbourhood: DataFrame
) -> DataFrame:
    """Hosts and revenue by the LGA of the host's neighbourhood, as written.

    Groups are (host neighbourhood, LGA name, month) but the neighbourhood is
    not shown, so an LGA and month can repeat. The host side (host rows times
    suburb matches) is reduced to distinct (host, neighbourhood, LGA) with a
    multiplicity before it meets the fact.
    """
    host_geo = (
        dim_host.select("host_id", "host_neighbourhood")
        .join(
            F.broadcast(dim_neighbourhood),
            F.col("host_neighbourhood") == F.col("suburb_name"),
            "left",
        )
        .groupBy("host_id", "host_neighbourhood", "lga_name")
        .agg(F.count(F.lit(1)).alias("k"))
        .withColumnRenamed("host_id", "dim_host_id")
    )
    joined = fact.join(host_geo, fact["host_id"] == host_geo["dim_host_id"], "left")
    weight = F.coalesce(F.col("k"), F.lit(1))
    agg = joined.groupBy("host_neighbourhood", "lga_name", "month_year").agg(
        F.count_distinct("dim_host_id").alias("distinct_hosts"),
        F.sum(F.col("estimated_revenue") * weight).cast("decimal(38,2)").alias("estimated_revenue"),
    )
    return agg.select(
        F.col("lga_name").alias("host_neighbourhood_lga"),
        "month_year",
        "distinct_hosts",
        "estimated_revenue",
        F.when(
            F.col("distinct_hosts") > 0,
            F.col("estimated_revenue").cast("double") / F.col("distinct_hosts").cast("double"),
        )
        .otherwise(F.lit(0.0))
        .alias("estimated_revenue_per_host"),
    )


def mart_host_neighbourhood_corrected(
    fact_corrected: DataFrame, dim_host_monthly: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Hosts, active listings and revenue per LGA of the host's neighbourhood and month."""
    hosts = dim_host_monthly.select("host_id", "month_year", "host_neighbourhood")
    areas = bridge.select(
        F.col("name").alias("host_neighbourhood"), "lga_code", F.col("lga_name")
    )
    # One row per host and month before the join: less to move, and no host is large any more.
    portfolios = fact_corrected.groupBy("host_id", "month_year").agg(
        F.count_if(_active()).alias("active_listings"), F.sum("estimated_revenue").alias("estimated_revenue")
    )
    joined = portfolios.join(hosts, ["host_id", "month_year"], "left").join(
        areas, "host_neighbourhood", "left"
    )
    agg = joined.groupBy("lga_code", "month_year").agg(
        F.first("lga_name", ignorenulls=True).alias("host_neighbourhood_lga"),
        F.count_distinct("host_id").alias("distinct_hosts"),
        F.sum("active_listings").alias("active_listings"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
    )
    return agg.select(
        "lga_code",
        "host_neighbourhood_lga",
        "month_year",
        "distinct_hosts",
        "active_listings",
        "estimated_revenue",
        F.try_divide(
            F.col("estimated_revenue").cast("double"),
            F.nullif(F.col("distinct_hosts"), F.lit(0)).cast("double"),
        ).alias("estimated_revenue_per_host"),
    )
