"""Geography: mapping neighbourhood names to Local Government Areas (LGAs).

Listing and host neighbourhoods are free text: sometimes a suburb, sometimes
an LGA name, in mixed case and with or without a ``(C)``-style qualifier. The
bridge maps every distinct name to one LGA code, trying suburbs first and LGA
names second, and picking the lowest code when several qualify.

The geography tables are fixed-size reference lists (one row per suburb or
LGA of the country), so they are broadcast; the names come from the listings
and are reduced to distinct values map-side before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import area_key
from staylake.operators.similar_names import similar_names


def lga_names_by_code(silver_codes: DataFrame) -> DataFrame:
    """One name per LGA code (the smallest, should a code carry several)."""
    return silver_codes.groupBy("lga_code").agg(F.min("lga_name").alias("lga_name"))


def with_lga(names: DataFrame, silver_suburbs: DataFrame, silver_codes: DataFrame) -> DataFrame:
    """(name, lga_code, matched_by) for each row of ``names``: its suburb's LGA, or else the LGA of that name."""
    code_keys = silver_codes.select(
        area_key("lga_name").alias("lga_key"), "lga_code"
    )
    by_lga_name = code_keys.groupBy("lga_key").agg(F.min("lga_code").alias("name_code"))
    by_suburb = (
        silver_suburbs.select(
            area_key("suburb_name").alias("area"), area_key("lga_name").alias("lga_key")
        )
        .join(code_keys, "lga_key", "inner")
        .groupBy("area")
        .agg(F.min("lga_code").alias("suburb_code"))
    )
    matched = (
        names.withColumn("area", area_key("name"))
        .join(F.broadcast(by_suburb), "area", "left")
        .join(
            F.broadcast(by_lga_name.withColumnRenamed("lga_key", "area")), "area", "left"
        )
    )
    code = F.coalesce("suburb_code", "name_code")
    how = (
        F.when(F.col("suburb_code").isNotNull(), F.lit("suburb"))
        .when(F.col("name_code").isNotNull(), F.lit("lga_name"))
    )
    return matched.select("name", code.alias("lga_code"), how.alias("matched_by"))


def area_lga_bridge(
    silver_listings: DataFrame, silver_suburbs: DataFrame, silver_codes: DataFrame
) -> DataFrame:
    """One row per distinct listing or host neighbourhood name with its LGA."""
    names = (
        silver_listings.select(F.col("listing_neighbourhood").alias("name"))
        .unionByName(silver_listings.select(F.col("host_neighbourhood").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return with_lga(names, silver_suburbs, silver_codes).join(
        F.broadcast(lga_names_by_code(silver_codes)), "lga_code", "left"
    ).select("name", "lga_code", "lga_name", "matched_by")


def match_misspelt_areas(
    misspelt: DataFrame, silver_suburbs: DataFrame, silver_codes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Known suburb and LGA names near each misspelt name, with their LGA; nearer ones have fewer ``edits``.

    ``misspelt`` has a column ``name``, written as :func:`area_key` writes names.
    """
    known = silver_suburbs.select(area_key("suburb_name").alias("name")).union(silver_codes.select(area_key("lga_name"))).distinct()
    codes = with_lga(known, silver_suburbs, silver_codes).select(F.col("name").alias("known_name"), "lga_code")
    pairs = similar_names(misspelt, codes, max_edits).withColumnRenamed("name", "misspelt_name")
    return pairs.join(F.broadcast(codes), "known_name").select("misspelt_name", "known_name", "edits", "lga_code")
