"""Forecasts of booked nights: accuracy, and no look ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import forecast
from staylake.plans.models import Models

MONTHS = [dt.date(2020, 11, 1), dt.date(2020, 12, 1), dt.date(2021, 5, 1)]


def test_forecasts_beat_repeating_the_latest_stays(spark, sf001):
    rows = jobs.listing_stays_forecast(spark, sf001)
    fact = Models(spark, sf001).fact_corrected
    before = fact.select("listing_id", F.add_months("month_year", 1).alias("month_year")).where("month_year >= '2020-11-01'")
    assert rows.select("listing_id", "month_year").exceptAll(before).isEmpty()
    assert before.exceptAll(rows.select("listing_id", "month_year")).isEmpty()
    assert rows.where("predicted_stays IS NULL OR predicted_stays NOT BETWEEN 0 AND 30").isEmpty()
    known = fact.where("number_of_stays IS NOT NULL").select("listing_id", "month_year", F.col("number_of_stays").alias("actual_stays"))
    assert rows.where("actual_stays IS NOT NULL").select(*known.columns).exceptAll(known).isEmpty()
    errors = forecast.forecast_errors(forecast.stays_forecasts(fact, [r[0] for r in before.select("month_year").distinct().collect()]))
    total = errors.agg(F.sum(F.col("error") * F.col("listings")), F.sum(F.col("error_of_repeating") * F.col("listings"))).first()
    assert total[0] <= 0.9 * total[1]


def test_later_rows_change_nothing(spark, sf001):
    fact = Models(spark, sf001).fact_corrected
    later = F.col("month_year") >= F.lit(MONTHS[1])
    changed = fact.where(~later | (F.col("listing_id") % 2 == 0)).withColumn("number_of_stays", F.when(later, 30).otherwise(F.col("number_of_stays")))
    columns = ("listing_id", "month_year", "predicted_stays")
    first, second = (forecast.stays_forecasts(f, MONTHS[:2]).select(*columns) for f in (fact, changed.repartition(5)))
    assert sorted(first.collect()) == sorted(second.collect())


def test_listings_without_known_stays(spark):
    rows = [(1, dt.date(2020, 10, 1), None), (2, dt.date(2020, 10, 1), None)]
    fact = spark.createDataFrame(rows, "listing_id long, month_year date, number_of_stays int")
    assert [r.predicted_stays for r in forecast.stays_forecasts(fact, MONTHS[:1]).collect()] == [15.0, 15.0]
    more = fact.union(spark.createDataFrame([(3, dt.date(2020, 10, 1), 8)], fact.schema))
    assert {r.predicted_stays for r in forecast.stays_forecasts(more, MONTHS[:1]).collect()} == {8.0}
    assert forecast.stays_forecasts(fact.limit(0), MONTHS).isEmpty()
