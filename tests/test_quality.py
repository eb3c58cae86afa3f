"""Validation rules on made-up raw rows (values invented for the test)."""

from __future__ import annotations

from staylake.plans import quality
from staylake.sources.tables import LISTING_COLUMNS

GOOD = dict(
    listing_id=1, scrape_id=20200512031545, scraped_date="2020-05-12", host_id=7, host_name="A",
    host_since="5/3/2015", host_is_superhost="t", host_neighbourhood="X", listing_neighbourhood="Y",
    property_type="P", room_type="R", accommodates="2", price="99.5", has_availability="t",
    availability_30="3.0", number_of_reviews="4", review_scores_rating="94.0",
    review_scores_accuracy="9", review_scores_cleanliness="9", review_scores_checkin="9",
    review_scores_communication="9", review_scores_value="9", source_file="05_2020.csv",
)
SCHEMA = ", ".join(
    f"{c} long" if c in ("listing_id", "scrape_id", "host_id") else f"{c} string" for c in LISTING_COLUMNS
)


def _frame(spark, changes):
    rows = []
    for change in changes:
        row = dict(GOOD, **change)
        rows.append(tuple(row[c] for c in LISTING_COLUMNS))
    return spark.createDataFrame(rows, SCHEMA)


def test_first_failing_rule(spark):
    df = _frame(
        spark,
        [
            {},
            {"listing_id": None, "price": "x"},
            {"host_since": "31/2/2015"},
            {"host_since": "NaN", "has_availability": "yes"},
            {"accommodates": "2.5"},
            {"price": "$1,200.00"},
            {"price": "10000.004"},
            {"availability_30": "31"},
            {"review_scores_value": "11"},
            {"review_scores_rating": "NaN"},
        ],
    )
    got = [r.reason for r in quality.classify_listing_rows(df).collect()]
    assert got == [
        None, "missing_listing_id", "bad_host_since", "bad_flag", "bad_integer", "bad_price",
        "bad_price", "bad_availability", "bad_score", None,
    ]


def test_column_rule_violations(spark):
    df = _frame(spark, [{}, {"price": "-5"}, {"price": "abc"}, {"availability_30": "35"}, {"listing_id": None}])
    got = {(r.column_name, r.rule): r.violations for r in quality.column_rule_violations(df).collect()}
    assert len(got) == 23
    assert got[("price", "out_of_range")] == 1
    assert got[("price", "unparseable")] == 1
    assert got[("availability_30", "out_of_range")] == 1
    assert got[("listing_id", "not_null")] == 1
    assert sum(got.values()) == 4


def test_reconciliation_counts(spark):
    df = _frame(spark, [{}, {}, {"scraped_date": "2020-04-30"}, {"listing_id": None, "source_file": "06_2020.csv"}])
    got = {r.source_file: r for r in quality.load_reconciliation(df).collect()}
    may = got["05_2020.csv"]
    assert (may.rows, may.repeated_rows, may.silver_rows, may.distinct_listings, may.late_rows) == (3, 1, 3, 1, 1)
    june = got["06_2020.csv"]
    assert (june.rows, june.silver_rows, june.distinct_listings) == (1, 0, 0)
