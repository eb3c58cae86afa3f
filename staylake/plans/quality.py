"""Data quality: repeated and late raw rows, rule violations, key integrity.

Every check is an aggregate over the whole raw table (map-side combined, one
shuffle at most), producing counts or the offending rows, never a sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parse import (
    file_month,
    is_flag_text,
    is_integer_text,
    is_plain_decimal,
    month_start,
    parse_dmy,
    parse_double,
    parse_decimal,
    parse_ymd,
    present,
)
from staylake.plans.silver import SCORE_BOUNDS
from staylake.sources.tables import LISTING_COLUMNS

INTEGER_COLUMNS = ("accommodates", "availability_30", "number_of_reviews")
FLAG_COLUMNS = ("host_is_superhost", "has_availability")


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once, with how often."""
    # Hardly any row has a copy, so each task would hold all of its rows if it counted them before they move.
    counted = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        "listing_id", "scrape_id", "source_file", "copies"
    )


def late_scrape_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose scrape month differs from the month of their file."""
    dated = raw.select(
        "listing_id",
        "scrape_id",
        "source_file",
        parse_ymd("scraped_date").alias("scraped_date"),
        file_month("source_file").alias("file_month"),
    ).where(F.col("scraped_date").isNotNull())
    return dated.select(
        "listing_id",
        "scrape_id",
        "source_file",
        "scraped_date",
        month_start("scraped_date").alias("scraped_month"),
        "file_month",
    ).where(~F.col("scraped_month").eqNullSafe(F.col("file_month")))


def multi_scrape_listing_months(raw: DataFrame) -> DataFrame:
    """Listing-months captured by more than one scrape run."""
    dated = raw.where(F.col("listing_id").isNotNull()).select(
        "listing_id", "scrape_id", month_start(parse_ymd("scraped_date")).alias("month_year")
    ).where(F.col("month_year").isNotNull())
    per_month = dated.groupBy("listing_id", "month_year").agg(
        F.count_distinct("scrape_id").alias("scrape_runs"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_month.where(F.col("scrape_runs") > 1)


def _outside(value: Column, lo, hi) -> Column:
    return value.isNotNull() & ~value.between(F.lit(lo), F.lit(hi))


def listing_rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are reported: (reason, broken?)."""
    bad_integer = F.lit(False)
    for c in INTEGER_COLUMNS:
        bad_integer = bad_integer | (present(c) & ~is_integer_text(c))
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        bad_flag = bad_flag | (present(c) & ~is_flag_text(c))
    bad_score = _outside(parse_double("review_scores_rating"), 0, 100) | (
        present("review_scores_rating") & ~is_plain_decimal("review_scores_rating")
    )
    for c, hi in SCORE_BOUNDS.items():
        if c != "review_scores_rating":
            bad_score = bad_score | _outside(parse_double(c), 0, hi)
    return [
        ("missing_listing_id", F.col("listing_id").isNull()),
        ("bad_scraped_date", parse_ymd("scraped_date").isNull()),
        ("bad_host_since", present("host_since") & parse_dmy("host_since").isNull()),
        ("bad_flag", bad_flag),
        ("bad_integer", bad_integer),
        (
            "bad_price",
            present("price")
            & (~is_plain_decimal("price") | _outside(parse_decimal("price"), 0, 10000)),
        ),
        ("bad_availability", _outside(F.when(is_integer_text("availability_30"), parse_decimal("availability_30")), 0, 30)),
        ("bad_score", bad_score),
    ]


def first_failing_rule() -> Column:
    """The first rule a raw listing row breaks, NULL when it breaks none."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(listing_rules()):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def classify_listing_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``, their first broken rule (NULL for clean rows)."""
    return raw.withColumn("reason", first_failing_rule())


def column_rule_violations(raw: DataFrame) -> DataFrame:
    """Rows breaking each (column, rule), zero counts included, in one pass."""
    checks: list[tuple[str, str, Column]] = [("listing_id", "not_null", F.col("listing_id").isNull())]
    unparseable = [
        ("scraped_date", present("scraped_date") & parse_ymd("scraped_date").isNull()),
        ("host_since", present("host_since") & parse_dmy("host_since").isNull()),
        *[(c, present(c) & ~is_flag_text(c)) for c in FLAG_COLUMNS],
        *[(c, present(c) & ~is_integer_text(c)) for c in INTEGER_COLUMNS],
        ("price", present("price") & ~is_plain_decimal("price")),
        *[(c, present(c) & ~is_plain_decimal(c)) for c in SCORE_BOUNDS],
    ]
    checks += [(c, "unparseable", cond) for c, cond in unparseable]
    out_of_range = [
        ("price", _outside(parse_decimal("price"), 0, 10000)),
        ("availability_30", _outside(F.when(is_integer_text("availability_30"), parse_decimal("availability_30")), 0, 30)),
        *[(c, _outside(parse_double(c), 0, hi)) for c, hi in SCORE_BOUNDS.items()],
    ]
    checks += [(c, "out_of_range", cond) for c, cond in out_of_range]
    counts = raw.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"v{i}").cast("long").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows, exact repeats, rows kept by cleaning, listings and late rows.

    Raw rows are first collapsed to distinct rows with their copy count (one
    map-side-combined shuffle), then summed per file.
    """
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    scraped_month = month_start(parse_ymd("scraped_date"))
    late = scraped_month.isNotNull() & ~scraped_month.eqNullSafe(file_month("source_file"))
    per_file = distinct_rows.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("listing_id").isNotNull(), F.col("copies")).otherwise(0)).alias(
            "silver_rows"
        ),
        F.count_distinct("listing_id").alias("distinct_listings"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    return per_file.select(
        "source_file",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("silver_rows").cast("long"),
        F.col("distinct_listings").cast("long"),
        F.col("late_rows").cast("long"),
    )


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` unchanged raw rows, for inspection."""
    return raw.select(*LISTING_COLUMNS).limit(n)


def key_integrity_check(
    fact: DataFrame,
    dim_host: DataFrame,
    dim_property_type: DataFrame,
    bridge: DataFrame,
    silver_suburbs: DataFrame,
    silver_codes: DataFrame,
    silver_g02: DataFrame,
) -> DataFrame:
    """Counts of duplicate keys and orphan references, one row per check."""

    def one(name: str, df: DataFrame, rows: Column | None = None) -> DataFrame:
        violations = F.count(F.lit(1)) if rows is None else F.coalesce(F.sum(rows), F.lit(0))
        return df.agg(violations.cast("long").alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    def without_match(column: str, known: DataFrame) -> DataFrame:
        # Counted first: a host or neighbourhood with a large share of the rows joins as one.
        return fact.groupBy(column).count().join(known, column, "left_anti")

    def dup_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).count().where(F.col("count") > 1)

    host_ids = dim_host.select("host_id").distinct()
    codes = silver_codes.select("lga_code").distinct()
    g02_codes = silver_g02.select("lga_code").where(F.col("lga_code").isNotNull()).distinct()
    mapped = bridge.where(F.col("lga_code").isNotNull()).select(
        F.col("name").alias("listing_neighbourhood")
    )
    checks = [
        one("duplicate_listing_month", dup_keys(fact, ["listing_id", "month_year"])),
        one("dim_host_duplicate_key", dup_keys(dim_host, ["host_id"])),
        one("dim_property_type_duplicate_key", dup_keys(dim_property_type, ["listing_id"])),
        one(
            "fact_orphan_host",
            without_match("host_id", host_ids),
            F.col("count"),
        ),
        one(
            "fact_unmapped_neighbourhood",
            without_match("listing_neighbourhood", mapped),
            F.col("count"),
        ),
        one(
            "suburb_in_several_lgas",
            silver_suburbs.groupBy("suburb_name")
            .agg(F.count_distinct("lga_name").alias("lgas"))
            .where(F.col("lgas") > 1),
        ),
        one("census_unknown_lga", g02_codes.join(codes, "lga_code", "left_anti")),
        one(
            "lga_without_census",
            codes.where(F.col("lga_code").isNotNull()).join(g02_codes, "lga_code", "left_anti"),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
