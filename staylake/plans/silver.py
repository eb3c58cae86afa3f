"""Silver layer: typed and cleaned copies of the five raw tables.

Each builder is a single projection plus filter over one raw table, so it
runs as one map-only stage: no shuffle, columns pruned at the scan. Invalid
values become NULL (the row is kept) and are counted by the quality checks;
only rows missing their identifying fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parse import (
    extract_code,
    is_flag_text,
    parse_dmy,
    parse_double,
    parse_flag,
    parse_flag_nullable,
    parse_int,
    parse_price,
    parse_score,
    parse_ymd,
    present,
)
from staylake.functions.text import clean_lga_name, default_text, trim_spaces, upper_name

# Review score columns with their inclusive upper bound (lower bound 0).
SCORE_BOUNDS = {
    "review_scores_rating": 100,
    "review_scores_accuracy": 10,
    "review_scores_cleanliness": 10,
    "review_scores_checkin": 10,
    "review_scores_communication": 10,
    "review_scores_value": 10,
}

SILVER_LISTING_COLUMNS = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    *SCORE_BOUNDS,
)

# Census G01 stems kept in silver, with their silver names.
G01_MEASURES = {
    "tot_p_m": "total_population_male",
    "tot_p_f": "total_population_female",
    "tot_p_p": "total_population_persons",
    "count_psns_occ_priv_dwgs_p": "occupied_private_dwellings",
    "count_persons_other_dwgs_p": "other_dwellings",
}

G02_INT_MEASURES = (
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "median_tot_hhd_inc_weekly",
)
G02_COLUMNS = (
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
)
G02_DOUBLE_MEASURES = ("average_num_psns_per_bedroom", "average_household_size")


def listing_columns() -> dict[str, Column]:
    """Each silver listing column, typed and cleaned from the raw column of its name."""
    # Ids arrive as integers from Parquet and as text from CSV; text that is
    # no integer becomes NULL rather than failing the job.
    ids = {c: F.col(c).try_cast("long") for c in ("listing_id", "scrape_id", "host_id")}
    typed = {
        **ids,
        "scraped_date": parse_ymd("scraped_date"),
        "host_name": default_text("host_name", "Unknown"),
        "host_since": parse_dmy("host_since"),
        "host_is_superhost": parse_flag_nullable("host_is_superhost"),
        "host_neighbourhood": upper_name("host_neighbourhood", "UNKNOWN"),
        "listing_neighbourhood": F.col("listing_neighbourhood"),
        "property_type": F.col("property_type"),
        "room_type": F.col("room_type"),
        "accommodates": parse_int("accommodates"),
        "price": parse_price("price"),
        "has_availability": parse_flag("has_availability"),
        "availability_30": parse_int("availability_30"),
        "number_of_reviews": parse_int("number_of_reviews"),
        **{c: parse_score(c, hi) for c, hi in SCORE_BOUNDS.items()},
    }
    return {c: typed[c] for c in SILVER_LISTING_COLUMNS}


def silver_listings_frame(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed listing rows; rows without a listing id are dropped, repeats kept.

    ``carry`` names further raw columns to keep as they are.
    """
    typed = listing_columns()
    return raw.where(typed["listing_id"].isNotNull()).select(*[v.alias(c) for c, v in typed.items()], *carry)


def _lost(name: str, typed: Column) -> Column:
    """True where a raw cell holds a value that cleaning would lose."""
    text = F.col(name).cast("string")
    kept = is_flag_text(name) if name == "has_availability" else typed.isNotNull()
    return present(text) & ~F.coalesce(kept, F.lit(False))


def first_lost_column() -> Column:
    """The first column of a raw listing row whose value cleaning would lose, NULL if it keeps all."""
    return F.coalesce(*[F.when(_lost(c, typed), F.lit(c)) for c, typed in listing_columns().items()])


def strict_listings_frame(raw: DataFrame) -> DataFrame:
    """Typed listing rows, one for each raw row, where a value that can't be typed fails the job.

    The error names the column and the value. Missing cells are treated as in
    :func:`silver_listings_frame`, but a missing listing id fails as well.
    """

    def strict(name: str, typed: Column) -> Column:
        text = F.col(name).cast("string")
        wrong = _lost(name, typed) | text.isNull() if name == "listing_id" else _lost(name, typed)
        error = F.raise_error(F.concat(F.lit(f"{name} can't hold the value "), F.coalesce(text, F.lit("NULL"))))
        return F.when(wrong, error).otherwise(typed).alias(name)

    return raw.select(*[strict(c, typed) for c, typed in listing_columns().items()])


def silver_census_g01_frame(raw: DataFrame) -> DataFrame:
    """LGA code and five counts; rows need a code and a total population."""
    return raw.where(present("lga_code_2016") & present("tot_p_p")).select(
        extract_code("lga_code_2016").alias("lga_code"),
        *[parse_int(src).alias(dst) for src, dst in G01_MEASURES.items()],
    )


def silver_census_g02_frame(raw: DataFrame) -> DataFrame:
    """LGA code, six integer medians and two double averages."""
    typed = {c: parse_int(c) for c in G02_INT_MEASURES}
    typed.update({c: parse_double(c) for c in G02_DOUBLE_MEASURES})
    return raw.where(present("lga_code_2016")).select(
        extract_code("lga_code_2016").alias("lga_code"),
        *[typed[c].alias(c) for c in G02_COLUMNS],
    )


def silver_lga_codes_frame(raw: DataFrame) -> DataFrame:
    """Integer code and cleaned name, both required; repeats kept."""
    code_text = trim_spaces("lga_code")
    return raw.where(
        code_text.rlike(r"^[+-]?[0-9]+\z")
        & code_text.try_cast("int").isNotNull()
        & F.col("lga_name").isNotNull()
    ).select(
        code_text.try_cast("int").alias("lga_code"),
        clean_lga_name("lga_name").alias("lga_name"),
    )


def silver_lga_suburbs_frame(raw: DataFrame) -> DataFrame:
    """Suburb-to-LGA pairs with trimmed names, both required; repeats kept."""
    return raw.where(F.col("lga_name").isNotNull() & F.col("suburb_name").isNotNull()).select(
        trim_spaces("lga_name").alias("lga_name"),
        trim_spaces("suburb_name").alias("suburb_name"),
    )
