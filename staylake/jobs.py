"""Runnable jobs: each takes a Spark session and the raw landing folder.

A job takes its models from :class:`staylake.plans.models.Models`, which stores
cleaned listings and star tables once for each state of the source files,
performs the step the warehouse needs (writing a table, publishing a view) and
returns the resulting DataFrame. Writes go to the session's warehouse root (see
:mod:`staylake.sources.storage`), and returned DataFrames read the stored
table, so what callers see is what was written.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans import analyses, confidence, delivery, dependencies, differences, forecast, geography, history, host_groups, hosts, insights
from staylake.plans import level_shifts, price_effects, publications, quality, silver, summaries
from staylake.plans.models import DEFAULT_AS_OF, Models
from staylake.sources.catalog import publish_table
from staylake.sources.storage import materialize_table, publish_view

SILVER = "silver"


# --- silver -----------------------------------------------------------------


def silver_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned listing rows, written to the silver layer."""
    return Models(spark, source_dir).silver_listings


def silver_census_g01(spark: SparkSession, source_dir: str) -> DataFrame:
    """LGA code with five population and dwelling counts, written to silver."""
    return materialize_table(Models(spark, source_dir).silver_census_g01, SILVER, "silver_census_g01")


def silver_census_g02(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed census medians and averages per LGA, written to silver."""
    return materialize_table(Models(spark, source_dir).silver_census_g02, SILVER, "silver_census_g02")


def silver_lga_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer LGA codes with cleaned names, written to silver."""
    return materialize_table(Models(spark, source_dir).silver_lga_codes, SILVER, "silver_lga_codes")


def silver_lga_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed suburb-to-LGA pairs, written to silver."""
    return materialize_table(Models(spark, source_dir).silver_lga_suburbs, SILVER, "silver_lga_suburbs")


def latest_scrape_per_listing_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """One silver row per listing and month: the latest scrape."""
    return Models(spark, source_dir).latest


def area_lga_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing and host neighbourhood name mapped to an LGA code."""
    return Models(spark, source_dir).bridge


# --- star -------------------------------------------------------------------


def fact_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly listing fact as the warehouse writes it, partitioned by month."""
    return Models(spark, source_dir).fact


def fact_listings_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing fact at one row per listing and month, partitioned by month."""
    return Models(spark, source_dir).fact_corrected


def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct combination of host attributes."""
    return Models(spark, source_dir).dim_host


def dim_host_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """One host row per host and month."""
    return Models(spark, source_dir).dim_host_monthly


def dim_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listing attribute combinations."""
    return Models(spark, source_dir).dim_listing


def dim_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct listing, property type, room type and capacity combinations."""
    return Models(spark, source_dir).dim_property_type


def dim_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct LGA and suburb name pairs."""
    return Models(spark, source_dir).dim_neighbourhood


# --- marts (published as views) ---------------------------------------------


def mart_listing_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly neighbourhood metrics exactly as the warehouse computes them."""
    return publish_view(Models(spark, source_dir).mart_listing_neighbourhood, "dm_listing_neighbourhood")


def mart_listing_neighbourhood_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly neighbourhood metrics without fan-out."""
    return publish_view(
        Models(spark, source_dir).mart_listing_neighbourhood_corrected,
        "dm_listing_neighbourhood_corrected",
    )


def mart_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly property-type metrics exactly as the warehouse computes them."""
    return publish_view(Models(spark, source_dir).mart_property_type, "dm_property_type")


def mart_property_type_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly property-type metrics from each listing-month's own attributes."""
    return publish_view(
        Models(spark, source_dir).mart_property_type_corrected, "dm_property_type_corrected"
    )


def mart_host_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly hosts and revenue by host LGA exactly as the warehouse computes them."""
    return publish_view(Models(spark, source_dir).mart_host_neighbourhood, "dm_host_neighbourhood")


def mart_host_neighbourhood_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly hosts, active listings and revenue per LGA, one row per LGA and month."""
    return publish_view(
        Models(spark, source_dir).mart_host_neighbourhood_corrected,
        "dm_host_neighbourhood_corrected",
    )


def mart_difference_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why listing and stay totals of the two neighbourhood marts differ, split by cause."""
    m = Models(spark, source_dir)
    return differences.mart_difference_causes(m.silver_listings, m.host_rows, m.fact_corrected)


# --- analyses ---------------------------------------------------------------


def top_bottom_lga_demographics(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Census demographics of the three best and three worst host LGAs."""
    m = Models(spark, source_dir)
    return analyses.top_bottom_lga_demographics(
        m.mart_host_neighbourhood_corrected, m.silver_census_g01, m.silver_census_g02, as_of
    )


def revenue_vs_median_age(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Neighbourhood revenue per active listing beside its LGA's median age."""
    m = Models(spark, source_dir)
    return analyses.revenue_vs_median_age(
        m.mart_listing_neighbourhood_corrected, m.bridge, m.silver_census_g02, as_of
    )


def revenue_age_correlation(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Pearson correlation of neighbourhood median age and revenue per active listing."""
    return analyses.revenue_age_correlation(revenue_vs_median_age(spark, source_dir, as_of))


def age_correlation_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correlation between neighbourhood median age and revenue, with its 95 % confidence range."""
    return confidence.age_correlation_confidence(revenue_vs_median_age(spark, source_dir))


def best_listing_type(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Most-stayed listing types in the five best-earning neighbourhoods."""
    m = Models(spark, source_dir)
    return analyses.best_listing_type(
        m.mart_listing_neighbourhood_corrected, m.fact_corrected_with_types, as_of
    )


def host_lga_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-listing hosts concentrated in one LGA or spread, as the warehouse computes it."""
    m = Models(spark, source_dir)
    return analyses.host_lga_concentration(
        m.fact, m.host_rows, m.dim_neighbourhood
    )


def host_lga_concentration_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts with several distinct listings, concentrated in one LGA or spread."""
    m = Models(spark, source_dir)
    return analyses.host_lga_concentration_corrected(m.fact_corrected, m.bridge)


def mortgage_coverage_by_lga(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per LGA, the share of single-listing hosts whose revenue covers the mortgage."""
    m = Models(spark, source_dir)
    return analyses.mortgage_coverage_by_lga(
        m.fact_corrected,
        m.bridge,
        m.silver_census_g02,
        geography.lga_names_by_code(m.silver_lga_codes),
        as_of,
    )


def mortgage_coverage(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The LGA with the highest mortgage coverage share."""
    return analyses.mortgage_coverage(mortgage_coverage_by_lga(spark, source_dir, as_of))


def lga_age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons in each census age band per LGA."""
    return analyses.lga_age_distribution(Models(spark, source_dir).raw.census_g01)


def lga_rent_vs_listing_revenue(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Trailing-year revenue per active listing against median monthly rent per LGA."""
    m = Models(spark, source_dir)
    return analyses.lga_rent_vs_listing_revenue(m.fact_corrected, m.bridge, m.silver_census_g02, as_of)


# --- reports on the corrected fact ------------------------------------------


def listing_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, continuing, returning and departed listings per month."""
    return insights.listing_churn_by_month(Models(spark, source_dir).fact_corrected)


def top_hosts_by_revenue(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The ten hosts with the highest trailing-year revenue."""
    return insights.top_hosts_by_revenue(Models(spark, source_dir).fact_corrected, as_of)


def top_listings_per_neighbourhood(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The three best-earning listings of each neighbourhood, ties included."""
    return insights.top_listings_per_neighbourhood(Models(spark, source_dir).fact_corrected, as_of)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles and 95th percentile per neighbourhood and month."""
    return insights.approx_price_quantiles(Models(spark, source_dir).fact_corrected)


def approx_distinct_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct hosts and listings per neighbourhood."""
    return insights.approx_distinct_hosts(Models(spark, source_dir).fact_corrected)


def shared_hosts_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate hosts that two neighbourhoods share, per month and over all months, from stored summaries."""
    return summaries.shared_hosts(Models(spark, source_dir).host_summaries)


def price_quantiles_any_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quantiles per neighbourhood for every span of months, from stored summaries."""
    m = Models(spark, source_dir)
    months = [r[0] for r in m.fact_corrected.select("month_year").distinct().collect()]
    return summaries.price_quantiles(m.price_summaries, summaries.all_spans(months))


def revenue_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a neighbourhood's revenue per active listing moved to a new level."""
    return level_shifts.revenue_level_shifts(Models(spark, source_dir).fact_corrected)


def listing_stays_forecast(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2020, 11, 1), last: dt.date = dt.date(2021, 5, 1)
) -> DataFrame:
    """Each listing's expected nights for the months from ``first`` to ``last``, the last one after the data.

    Writes the forecasts and, per past month, their error beside that of repeating the latest stays.
    """
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    forecasts = forecast.stays_forecasts(Models(spark, source_dir).fact_corrected, months)
    stored = materialize_table(forecasts, "forecasts", "listing_stays", partition_by=["month_year"])
    materialize_table(forecast.forecast_errors(stored), "forecasts", "listing_stays_errors")
    return stored.select(*forecast.COLUMNS)


def neighbourhood_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing inside each neighbourhood's span."""
    return insights.neighbourhood_month_gaps(Models(spark, source_dir).fact_corrected)


def listing_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last month, months present and gaps per listing."""
    return insights.listing_lifecycle(Models(spark, source_dir).fact_corrected)


def lga_monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights, available nights and occupancy per LGA and month."""
    m = Models(spark, source_dir)
    return insights.lga_monthly_occupancy(m.fact_corrected, m.bridge)


def host_portfolio_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, active listings, neighbourhoods and revenue per host and month."""
    return insights.host_portfolio_monthly(Models(spark, source_dir).fact_corrected)


def neighbourhood_rolling_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly stays per neighbourhood with a trailing three-month total."""
    return insights.neighbourhood_rolling_stays(Models(spark, source_dir).fact_corrected)


def review_scores_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average review scores per neighbourhood over each listing's latest month."""
    return insights.review_scores_by_neighbourhood(Models(spark, source_dir).latest)


def superhost_revenue_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per active listing of superhosts against other hosts, per LGA and month."""
    m = Models(spark, source_dir)
    return insights.superhost_revenue_gap(m.fact_corrected, m.dim_host_monthly, m.bridge)


def occupancy_by_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights, available nights and occupancy per property and room type and month."""
    return insights.occupancy_by_property_type(Models(spark, source_dir).fact_corrected_with_types)


def price_change_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of listings changing price each month, per neighbourhood."""
    return insights.price_change_by_neighbourhood(Models(spark, source_dir).latest)


def host_tenure_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per active listing by years since the host's start."""
    m = Models(spark, source_dir)
    return insights.host_tenure_revenue(m.fact_corrected, m.dim_host_monthly)


def matched_listing_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price index per LGA and month from listings seen in consecutive months."""
    m = Models(spark, source_dir)
    return insights.matched_listing_price_index(m.fact_corrected, m.bridge)


def host_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts recorded under several spellings of their name."""
    return hosts.host_name_variants(Models(spark, source_dir).silver_listings)


def hosts_run_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of host ids behind which the same people seem to run listings."""
    return host_groups.hosts_run_together(Models(spark, source_dir).latest)


# --- history ----------------------------------------------------------------


def snapshot_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing change history rebuilt from all months, written to the history layer."""
    built = history.snapshot_listings(Models(spark, source_dir).latest)
    return materialize_table(built, "history", "listings")


def snapshot_listings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing change history maintained month by month; resumable, ends equal to the rebuild.

    The history state belongs to its landing folder: a rerun over the same
    folder resumes it, another folder gets a history of its own.
    """
    source_key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return history.snapshot_listings_incremental(
        spark,
        Models(spark, source_dir).latest,
        history.history_location(spark, f"listings_incremental/source={source_key}"),
    )


def listing_history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every monthly fact row with the history version valid in its month."""
    m = Models(spark, source_dir)
    return history.listing_history_as_of(m.fact_corrected, history.snapshot_listings(m.latest))


def listing_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price change between consecutive listing versions."""
    return history.listing_price_changes(history.snapshot_listings(Models(spark, source_dir).latest))


def superhost_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which hosts gained or lost superhost status."""
    return history.superhost_transitions(Models(spark, source_dir).dim_host_monthly)


# --- quality ----------------------------------------------------------------


def preview_raw_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten raw listing rows for inspection."""
    return quality.preview(Models(spark, source_dir).raw.listings)


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listing rows occurring more than once."""
    return quality.raw_duplicate_rows(Models(spark, source_dir).raw.listings)


def late_scrape_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows scraped in another month than their file's."""
    return quality.late_scrape_rows(Models(spark, source_dir).raw.listings)


def multi_scrape_listing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing-months captured by more than one scrape run."""
    return quality.multi_scrape_listing_months(Models(spark, source_dir).raw.listings)


def quarantine_listing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking a validation rule, with the first rule broken.

    Writes every raw row once, partitioned into ``outcome=clean`` and
    ``outcome=quarantine``, and returns the quarantine.
    """
    checked = quality.classify_listing_rows(Models(spark, source_dir).raw.listings)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    stored = materialize_table(
        checked.withColumn("outcome", outcome), "quality", "listing_rows", partition_by=["outcome"]
    )
    return stored.where(F.col("outcome") == "quarantine").select(
        "listing_id", "scrape_id", "source_file", "reason"
    )


def strict_silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver listings without a lost value, as the table ``silver.strict_listings``.

    Rows that break a rule, or of which cleaning would lose a value, are
    stored apart with the reason. Any such value among the others would stop the
    load, and the table would stay as it was.
    """
    raw = Models(spark, source_dir).raw.listings
    lost = F.concat(F.lit("untypable_"), silver.first_lost_column())
    checked = raw.withColumn("reason", F.coalesce(quality.first_failing_rule(), lost))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("set_aside"))
    stored = materialize_table(checked.withColumn("outcome", outcome), "quality", "strict_rows", partition_by=["outcome"])
    return publish_table(silver.strict_listings_frame(stored.where("outcome = 'clean'")), SILVER, "strict_listings")


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, not-null and range violations per raw listing column."""
    return quality.column_rule_violations(Models(spark, source_dir).raw.listings)


def listing_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listing columns that one or two other columns determine."""
    return dependencies.column_dependencies(dependencies.typed_listings(Models(spark, source_dir).raw.listings), key="listing_id")


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeats, kept rows, listings and late rows per monthly file."""
    return quality.load_reconciliation(Models(spark, source_dir).raw.listings)


def key_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate keys and orphan references across cleaned and star tables."""
    m = Models(spark, source_dir)
    return quality.key_integrity_check(
        m.fact,
        m.dim_host,
        m.dim_property_type,
        m.bridge,
        m.silver_lga_suburbs,
        m.silver_lga_codes,
        m.silver_census_g02,
    )


# --- deliveries -------------------------------------------------------------


def sorted_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes three marts and two analyses as CSV reports in reading order; one row per report line."""
    builders = {
        f.__name__: f
        for f in (
            mart_listing_neighbourhood_corrected,
            mart_property_type_corrected,
            mart_host_neighbourhood_corrected,
            best_listing_type,
            host_lga_concentration_corrected,
        )
    }
    return delivery.write_reports(
        spark, {name: (builders[name](spark, source_dir), keys) for name, keys in delivery.SORTED_REPORTS.items()}
    )


def mart_publication_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the neighbourhood mart said after each monthly file, one row per version."""
    built = publications.mart_publication_history(Models(spark, source_dir).raw.listings)
    return materialize_table(built, "history", "mart_publications")


def listing_price_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What capacity, room type and superhost status add to a listing's price."""
    return price_effects.listing_price_effects(Models(spark, source_dir).latest)
