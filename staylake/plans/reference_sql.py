"""DuckDB SQL stating what the queries return, over the raw tables as views.

Each statement reads the raw tables under their own names (listing_scrapes,
lga_codes, lga_suburbs, census_g01, census_g02) and recomputes a query's
result independently of Spark, in the most direct form: the as-written marts
really join every dimension row (no weights), rankings use window functions.
The tests compare these with the Spark jobs.
"""

from __future__ import annotations

_MISSING = "('', 'NaN', 'NA', 'N/A', 'null', 'NULL')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_MISSING})"


def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS INTEGER) END"
    )


def _dec_ok(c: str) -> str:
    return f"regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')"


def _score(c: str, hi: int) -> str:
    v = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN {_dec_ok(c)} AND {v} BETWEEN 0 AND {hi} THEN {v} END"


_SCORES = {
    "review_scores_rating": 100,
    "review_scores_accuracy": 10,
    "review_scores_cleanliness": 10,
    "review_scores_checkin": 10,
    "review_scores_communication": 10,
    "review_scores_value": 10,
}

_PRICE = (
    "CASE WHEN " + _dec_ok("price") + " AND TRY_CAST(price AS DECIMAL(38,10)) BETWEEN 0 AND 10000 "
    "THEN ROUND(TRY_CAST(price AS DECIMAL(38,10)), 2)::DECIMAL(18,2) END"
)

SILVER_LISTINGS_SELECT = f"""
SELECT
  listing_id::BIGINT AS listing_id,
  scrape_id::BIGINT AS scrape_id,
  TRY_STRPTIME(scraped_date, '%Y-%m-%d')::DATE AS scraped_date,
  host_id::BIGINT AS host_id,
  CASE WHEN {_missing('host_name')} THEN 'Unknown' ELSE host_name END AS host_name,
  CASE WHEN regexp_full_match(host_since, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN TRY_STRPTIME(host_since, '%d/%m/%Y')::DATE END AS host_since,
  CASE host_is_superhost WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS host_is_superhost,
  upper(CASE WHEN {_missing('host_neighbourhood')} THEN 'UNKNOWN' ELSE host_neighbourhood END)
    AS host_neighbourhood,
  listing_neighbourhood,
  property_type,
  room_type,
  {_int('accommodates')} AS accommodates,
  {_PRICE} AS price,
  coalesce(has_availability = 't', FALSE) AS has_availability,
  {_int('availability_30')} AS availability_30,
  {_int('number_of_reviews')} AS number_of_reviews,
  {", ".join(f"{_score(c, hi)} AS {c}" for c, hi in _SCORES.items())}
FROM listing_scrapes
WHERE listing_id IS NOT NULL
"""

_LISTING_COLS = (
    "listing_id, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, "
    "host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, "
    "has_availability, availability_30, number_of_reviews, review_scores_rating, "
    "review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, "
    "review_scores_communication, review_scores_value"
)

# Shared CTEs: silver, latest scrape, the two facts and the dimensions.
STAR_CTES = f"""
silver AS ({SILVER_LISTINGS_SELECT}),
latest AS (
  SELECT {_LISTING_COLS}, month_year FROM (
    SELECT *, date_trunc('month', scraped_date)::DATE AS month_year,
      row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date)
                         ORDER BY scraped_date DESC, scrape_id DESC,
                           host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST, review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST, review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST, review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST) AS rn
    FROM silver WHERE scraped_date IS NOT NULL) WHERE rn = 1
),
fact AS (
  SELECT listing_id, host_id, date_trunc('month', scraped_date)::DATE AS month_year, price,
    number_of_reviews, availability_30, (30 - availability_30)::INTEGER AS number_of_stays,
    ((30 - availability_30) * price)::DECIMAL(29,2) AS estimated_revenue,
    review_scores_rating, has_availability, listing_neighbourhood
  FROM silver
),
fact_c AS (
  SELECT listing_id, host_id, month_year, price, number_of_reviews, availability_30,
    CASE WHEN has_availability THEN (30 - availability_30)::INTEGER END AS number_of_stays,
    CASE WHEN has_availability THEN ((30 - availability_30) * price)::DECIMAL(29,2) END
      AS estimated_revenue,
    review_scores_rating, has_availability, listing_neighbourhood,
    property_type, room_type, accommodates
  FROM latest
),
dim_host AS (
  SELECT DISTINCT host_id, host_name, host_neighbourhood, host_since, host_is_superhost
  FROM silver WHERE host_id IS NOT NULL
),
dim_host_m AS (
  SELECT host_id, host_name, host_neighbourhood, host_since, host_is_superhost, month_year FROM (
    SELECT *, date_trunc('month', scraped_date)::DATE AS month_year,
      row_number() OVER (PARTITION BY host_id, date_trunc('month', scraped_date)
                         ORDER BY scraped_date DESC, listing_id DESC, scrape_id DESC,
                           host_name DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
                           host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST) AS rn
    FROM silver WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL) WHERE rn = 1
),
dim_pt AS (
  SELECT DISTINCT listing_id, property_type, room_type, accommodates
  FROM silver WHERE property_type IS NOT NULL
),
sub AS (
  SELECT trim(lga_name, ' ') AS lga_name, trim(suburb_name, ' ') AS suburb_name
  FROM lga_suburbs WHERE lga_name IS NOT NULL AND suburb_name IS NOT NULL
),
dim_nb AS (SELECT DISTINCT lga_name, suburb_name FROM sub),
codes AS (
  SELECT TRY_CAST(trim(lga_code, ' ') AS INTEGER) AS lga_code,
    trim(replace(lga_name, ')', ''), ' ') AS lga_name
  FROM lga_codes
  WHERE regexp_full_match(trim(lga_code, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(lga_code, ' ') AS INTEGER) IS NOT NULL AND lga_name IS NOT NULL
),
g02 AS (
  SELECT TRY_CAST(regexp_replace(lga_code_2016, '[^0-9]', '', 'g') AS INTEGER) AS lga_code,
    {_int('median_age_persons')} AS median_age_persons,
    {_int('median_mortgage_repay_monthly')} AS median_mortgage_repay_monthly,
    {_int('median_rent_weekly')} AS median_rent_weekly,
    {_int('median_tot_prsnl_inc_weekly')} AS median_tot_prsnl_inc_weekly,
    {_int('median_tot_fam_inc_weekly')} AS median_tot_fam_inc_weekly,
    CASE WHEN {_dec_ok('average_num_psns_per_bedroom')}
         THEN TRY_CAST(average_num_psns_per_bedroom AS DOUBLE) END AS average_num_psns_per_bedroom,
    {_int('median_tot_hhd_inc_weekly')} AS median_tot_hhd_inc_weekly,
    CASE WHEN {_dec_ok('average_household_size')}
         THEN TRY_CAST(average_household_size AS DOUBLE) END AS average_household_size
  FROM census_g02 WHERE NOT {_missing('lga_code_2016')}
),
g01 AS (
  SELECT TRY_CAST(regexp_replace(lga_code_2016, '[^0-9]', '', 'g') AS INTEGER) AS lga_code,
    {_int('tot_p_m')} AS total_population_male,
    {_int('tot_p_f')} AS total_population_female,
    {_int('tot_p_p')} AS total_population_persons,
    {_int('count_psns_occ_priv_dwgs_p')} AS occupied_private_dwellings,
    {_int('count_persons_other_dwgs_p')} AS other_dwellings
  FROM census_g01 WHERE NOT {_missing('lga_code_2016')} AND NOT {_missing('tot_p_p')}
),
names AS (
  SELECT DISTINCT name FROM (
    SELECT listing_neighbourhood AS name FROM silver
    UNION ALL SELECT host_neighbourhood FROM silver) WHERE name IS NOT NULL
),
keyed_codes AS (
  SELECT trim(regexp_replace(upper(trim(lga_name, ' ')), ' \\([[:alpha:]]+\\)?$', ''), ' ') AS k,
    lga_code FROM codes
),
bridge AS (
  SELECT n.name, coalesce(s.code, l.code) AS lga_code,
    (SELECT min(lga_name) FROM codes c WHERE c.lga_code = coalesce(s.code, l.code)) AS lga_name,
    CASE WHEN s.code IS NOT NULL THEN 'suburb' WHEN l.code IS NOT NULL THEN 'lga_name' END
      AS matched_by
  FROM names n
  LEFT JOIN (
    SELECT trim(regexp_replace(upper(trim(sub.suburb_name, ' ')), ' \\([[:alpha:]]+\\)?$', ''), ' ')
      AS k, min(kc.lga_code) AS code
    FROM sub JOIN keyed_codes kc
      ON kc.k = trim(regexp_replace(upper(trim(sub.lga_name, ' ')), ' \\([[:alpha:]]+\\)?$', ''), ' ')
    GROUP BY 1
  ) s ON s.k = trim(regexp_replace(upper(trim(n.name, ' ')), ' \\([[:alpha:]]+\\)?$', ''), ' ')
  LEFT JOIN (SELECT k, min(lga_code) AS code FROM keyed_codes GROUP BY k) l
    ON l.k = trim(regexp_replace(upper(trim(n.name, ' ')), ' \\([[:alpha:]]+\\)?$', ''), ' ')
)
"""


def _with(body: str) -> str:
    return "WITH " + STAR_CTES + body


def _pct(col: str, keys: str, null_keys_mask: str | None) -> str:
    prev = f"lag({col}) OVER (PARTITION BY {keys} ORDER BY month_year)"
    expr = (
        f"CASE WHEN month_year IS NULL OR {prev} IS NULL OR {prev} = 0 THEN NULL "
        f"ELSE ({col} - {prev}) * 100.0 / {prev} END"
    )
    if null_keys_mask:
        expr = f"CASE WHEN {null_keys_mask} THEN NULL ELSE {expr} END"
    return expr


_MART_AGGS = """
  count(*) FILTER (WHERE has_availability) AS active_listings,
  count(*) FILTER (WHERE NOT has_availability) AS inactive_listings,
  count(*) AS total_listings,
  min(price) AS min_price, max(price) AS max_price,
  quantile_cont(price::DOUBLE, 0.5) AS median_price,
  avg(price::DOUBLE) AS avg_price,
  count(DISTINCT j.host_id) AS distinct_hosts,
  {rate} AS superhost_rate,
  avg(review_scores_rating) AS avg_review_scores_rating,
  sum(number_of_stays) FILTER (WHERE has_availability) AS total_stays,
  avg(estimated_revenue::DOUBLE) {rev_filter} AS avg_estimated_revenue_per_active_listing
"""

_WRITTEN_RATE = "(count(*) FILTER (WHERE host_is_superhost) // count(DISTINCT j.host_id)) * 100"
_CORRECTED_RATE = (
    "count(DISTINCT j.host_id) FILTER (WHERE host_is_superhost) * 100.0 / count(DISTINCT j.host_id)"
)

_MART_OUT = (
    "month_year, active_listings, inactive_listings, total_listings, min_price, max_price, "
    "median_price, avg_price, distinct_hosts, superhost_rate, avg_review_scores_rating, "
    "total_stays::BIGINT AS total_stays, avg_estimated_revenue_per_active_listing"
)


def _mart(keys: str, joined: str, rate: str, rev_filter: str, mask: str | None, extra: str = "") -> str:
    aggs = _MART_AGGS.format(rate=rate, rev_filter=rev_filter)
    grouped = f"SELECT {keys}, month_year, {aggs} {extra} FROM ({joined}) j GROUP BY ALL"
    return _with(
        f""",
g AS ({grouped})
SELECT {keys}, {_MART_OUT},
  {_pct('active_listings', keys, mask)} AS pct_change_active_listings,
  {_pct('inactive_listings', keys, mask)} AS pct_change_inactive_listings
  {', estimated_revenue' if extra else ''}
FROM g
"""
    )


_WINDOW = "month_year BETWEEN DATE '2020-05-01' AND DATE '2021-04-01'"

_MART_LN_C = (
    "SELECT listing_neighbourhood, month_year, "
    "count(*) FILTER (WHERE has_availability) AS active_listings, "
    "avg(estimated_revenue::DOUBLE) AS avg_rev, sum(estimated_revenue) AS estimated_revenue "
    "FROM fact_c f JOIN dim_host_m d USING (host_id, month_year) GROUP BY ALL"
)

_MART_HN_C = (
    "SELECT b.lga_code, min(b.lga_name) AS lga, f.month_year, "
    "count(*) FILTER (WHERE f.has_availability) AS active_listings, "
    "sum(f.estimated_revenue) AS estimated_revenue "
    "FROM fact_c f LEFT JOIN dim_host_m d ON f.host_id = d.host_id AND f.month_year = d.month_year "
    "LEFT JOIN bridge b ON b.name = d.host_neighbourhood GROUP BY b.lga_code, f.month_year"
)

_REV_AGE = f"""
, mart AS ({_MART_LN_C}),
per AS (
  SELECT listing_neighbourhood AS neighbourhood,
    sum(estimated_revenue)::DOUBLE / nullif(sum(active_listings), 0) AS revenue_per_active_listing
  FROM mart WHERE listing_neighbourhood IS NOT NULL AND {_WINDOW} GROUP BY 1),
ra AS (
  SELECT per.neighbourhood, b.lga_code, per.revenue_per_active_listing, g02.median_age_persons
  FROM per JOIN bridge b ON b.name = per.neighbourhood JOIN g02 ON g02.lga_code = b.lga_code
  WHERE b.lga_code IS NOT NULL AND g02.median_age_persons IS NOT NULL)
"""

_COVERAGE = f"""
, w AS (SELECT * FROM fact_c WHERE {_WINDOW} AND host_id IS NOT NULL),
single AS (SELECT host_id FROM w GROUP BY host_id HAVING count(DISTINCT listing_id) = 1),
per_host AS (
  SELECT w.host_id, b.lga_code, sum(w.estimated_revenue) AS annual_revenue
  FROM w JOIN single USING (host_id) JOIN bridge b ON b.name = w.listing_neighbourhood
  WHERE b.lga_code IS NOT NULL GROUP BY ALL),
cov AS (
  SELECT p.lga_code, (SELECT min(lga_name) FROM codes c WHERE c.lga_code = p.lga_code) AS lga_name,
    count(*) AS total_single_listing_hosts,
    count(*) FILTER (WHERE coalesce(annual_revenue >= 12 * median_mortgage_repay_monthly, FALSE))
      AS hosts_covering_mortgage
  FROM per_host p JOIN g02 ON g02.lga_code = p.lga_code GROUP BY p.lga_code),
cov_pct AS (
  SELECT *, round(hosts_covering_mortgage * 100.0 / total_single_listing_hosts, 2)::DECIMAL(5,2)
    AS coverage_percentage FROM cov)
"""

QUERIES: dict[str, str] = {
    "silver_listings": SILVER_LISTINGS_SELECT,
    "latest_scrape_per_listing_month": _with("SELECT * FROM latest"),
    "fact_listings": _with("SELECT * FROM fact"),
    "fact_listings_corrected": _with(
        "SELECT * EXCLUDE (property_type, room_type, accommodates) FROM fact_c"
    ),
    "dim_host": _with("SELECT * FROM dim_host"),
    "dim_listing": _with(
        "SELECT DISTINCT listing_id, listing_neighbourhood, property_type, room_type, accommodates "
        "FROM silver"
    ),
    "dim_property_type": _with("SELECT * FROM dim_pt"),
    "dim_neighbourhood": _with("SELECT * FROM dim_nb"),
    "silver_lga_codes": _with("SELECT * FROM codes"),
    "silver_lga_suburbs": _with("SELECT * FROM sub"),
    "area_lga_bridge": _with("SELECT name, lga_code, lga_name, matched_by FROM bridge"),
    "mart_listing_neighbourhood": _mart(
        "listing_neighbourhood",
        "SELECT f.*, d.host_is_superhost FROM fact f JOIN dim_host d ON f.host_id = d.host_id",
        _WRITTEN_RATE,
        "",
        "listing_neighbourhood IS NULL",
    ),
    "mart_listing_neighbourhood_corrected": _mart(
        "listing_neighbourhood",
        "SELECT f.*, d.host_is_superhost FROM fact_c f "
        "JOIN dim_host_m d ON f.host_id = d.host_id AND f.month_year = d.month_year",
        _CORRECTED_RATE,
        "",
        None,
        ", sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue",
    ),
    "mart_property_type": _mart(
        "property_type, room_type, accommodates",
        "SELECT f.* EXCLUDE (listing_id), p.*, d.host_is_superhost FROM fact f "
        "JOIN dim_pt p ON f.listing_id = p.listing_id JOIN dim_host d ON f.host_id = d.host_id",
        _WRITTEN_RATE,
        "FILTER (WHERE has_availability)",
        "property_type IS NULL OR room_type IS NULL OR accommodates IS NULL",
    ),
    "mart_property_type_corrected": _mart(
        "property_type, room_type, accommodates",
        "SELECT f.*, d.host_is_superhost FROM fact_c f "
        "JOIN dim_host_m d ON f.host_id = d.host_id AND f.month_year = d.month_year",
        _CORRECTED_RATE,
        "",
        None,
        ", sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue",
    ),
    "mart_host_neighbourhood": _with(
        """
SELECT n.lga_name AS host_neighbourhood_lga, f.month_year,
  count(DISTINCT d.host_id) AS distinct_hosts,
  sum(f.estimated_revenue)::DECIMAL(38,2) AS estimated_revenue,
  CASE WHEN count(DISTINCT d.host_id) > 0
       THEN sum(f.estimated_revenue)::DOUBLE / count(DISTINCT d.host_id) ELSE 0 END
    AS estimated_revenue_per_host
FROM fact f LEFT JOIN dim_host d ON f.host_id = d.host_id
LEFT JOIN dim_nb n ON d.host_neighbourhood = n.suburb_name
GROUP BY d.host_neighbourhood, n.lga_name, f.month_year
"""
    ),
    "mart_host_neighbourhood_corrected": _with(
        """
SELECT b.lga_code, min(b.lga_name) AS host_neighbourhood_lga, f.month_year,
  count(DISTINCT f.host_id) AS distinct_hosts,
  count(*) FILTER (WHERE f.has_availability) AS active_listings,
  sum(f.estimated_revenue)::DECIMAL(38,2) AS estimated_revenue,
  sum(f.estimated_revenue)::DOUBLE / nullif(count(DISTINCT f.host_id), 0)
    AS estimated_revenue_per_host
FROM fact_c f LEFT JOIN dim_host_m d ON f.host_id = d.host_id AND f.month_year = d.month_year
LEFT JOIN bridge b ON b.name = d.host_neighbourhood
GROUP BY b.lga_code, f.month_year
"""
    ),
    "host_lga_concentration_corrected": _with(
        """
SELECT f.host_id, count(DISTINCT f.listing_id) AS total_listings,
  count(DISTINCT b.lga_code) AS distinct_lgas,
  CASE WHEN count(DISTINCT b.lga_code) = 1 THEN 'Concentrated in one LGA'
       ELSE 'Spread across multiple LGAs' END AS lga_distribution
FROM fact_c f JOIN bridge b ON b.name = f.listing_neighbourhood
WHERE f.host_id IS NOT NULL AND b.lga_code IS NOT NULL
GROUP BY f.host_id HAVING count(DISTINCT f.listing_id) > 1
"""
    ),
    "host_lga_concentration": _with(
        """
SELECT f.host_id, count(*) AS total_listings, count(DISTINCT n.lga_name) AS distinct_lgas,
  CASE WHEN count(DISTINCT n.lga_name) = 1 THEN 'Concentrated in one LGA'
       ELSE 'Spread across multiple LGAs' END AS lga_distribution
FROM fact f JOIN dim_host d ON f.host_id = d.host_id
JOIN dim_nb n ON f.listing_neighbourhood = n.suburb_name
GROUP BY f.host_id HAVING count(*) > 1
"""
    ),
    "lga_rent_vs_listing_revenue": _with(
        """
, per AS (
  SELECT b.lga_code, count(*) FILTER (WHERE f.has_availability) AS active_listing_months,
    sum(f.estimated_revenue) AS rev
  FROM fact_c f JOIN bridge b ON b.name = f.listing_neighbourhood
  WHERE b.lga_code IS NOT NULL AND f.month_year BETWEEN DATE '2020-05-01' AND DATE '2021-04-01'
  GROUP BY b.lga_code)
SELECT per.lga_code, active_listing_months,
  rev::DOUBLE / nullif(active_listing_months, 0) AS revenue_per_active_listing,
  g02.median_rent_weekly * 52.0 / 12.0 AS monthly_median_rent,
  (rev::DOUBLE / nullif(active_listing_months, 0)) / (g02.median_rent_weekly * 52.0 / 12.0)
    AS revenue_to_rent_ratio
FROM per JOIN g02 ON g02.lga_code = per.lga_code WHERE g02.median_rent_weekly IS NOT NULL
"""
    ),
    "top_hosts_by_revenue": _with(
        """
, per AS (
  SELECT host_id, sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue,
    count(DISTINCT listing_id) AS listings
  FROM fact_c WHERE host_id IS NOT NULL
    AND month_year BETWEEN DATE '2020-05-01' AND DATE '2021-04-01'
  GROUP BY host_id HAVING sum(estimated_revenue) IS NOT NULL)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY estimated_revenue DESC, host_id))::INTEGER AS revenue_rank,
    host_id, estimated_revenue, listings FROM per) WHERE revenue_rank <= 10
"""
    ),
    "top_listings_per_neighbourhood": _with(
        """
, per AS (
  SELECT listing_neighbourhood, listing_id, sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue
  FROM fact_c WHERE listing_neighbourhood IS NOT NULL
    AND month_year BETWEEN DATE '2020-05-01' AND DATE '2021-04-01'
  GROUP BY ALL HAVING sum(estimated_revenue) IS NOT NULL)
SELECT * FROM (
  SELECT *, (rank() OVER (PARTITION BY listing_neighbourhood ORDER BY estimated_revenue DESC))::INTEGER
    AS revenue_rank FROM per) WHERE revenue_rank <= 3
"""
    ),
    "host_portfolio_monthly": _with(
        """
SELECT host_id, month_year, count(DISTINCT listing_id) AS listings,
  count(*) FILTER (WHERE has_availability) AS active_listings,
  count(DISTINCT listing_neighbourhood) AS neighbourhoods,
  sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue
FROM fact_c WHERE host_id IS NOT NULL GROUP BY ALL
"""
    ),
    "silver_census_g01": _with("SELECT * FROM g01"),
    "silver_census_g02": _with(
        "SELECT lga_code, median_age_persons, median_mortgage_repay_monthly, "
        "median_tot_prsnl_inc_weekly, median_rent_weekly, median_tot_fam_inc_weekly, "
        "average_num_psns_per_bedroom, median_tot_hhd_inc_weekly, average_household_size FROM g02"
    ),
    "revenue_vs_median_age": _with(_REV_AGE + " SELECT * FROM ra"),
    "revenue_age_correlation": _with(
        _REV_AGE
        + """
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(median_age_persons) > 0
            AND stddev_pop(revenue_per_active_listing) > 0
       THEN covar_pop(median_age_persons, revenue_per_active_listing)
            / (stddev_pop(median_age_persons) * stddev_pop(revenue_per_active_listing)) END
    AS correlation
FROM ra WHERE revenue_per_active_listing IS NOT NULL AND median_age_persons IS NOT NULL
"""
    ),
    "top_bottom_lga_demographics": _with(
        f"""
, mart AS ({_MART_HN_C}),
scored AS (
  SELECT lga_code, min(lga) AS lga,
    sum(estimated_revenue)::DOUBLE / nullif(sum(active_listings), 0) AS revenue_per_active_listing
  FROM mart WHERE lga_code IS NOT NULL AND {_WINDOW} GROUP BY lga_code),
valid AS (SELECT * FROM scored WHERE revenue_per_active_listing IS NOT NULL),
picked AS (
  (SELECT 'top' AS rank_group, * FROM valid ORDER BY revenue_per_active_listing DESC, lga_code LIMIT 3)
  UNION ALL
  (SELECT 'bottom', * FROM valid ORDER BY revenue_per_active_listing ASC, lga_code LIMIT 3))
SELECT rank_group, p.lga_code, lga, revenue_per_active_listing, total_population_male,
  total_population_female, median_age_persons, average_household_size
FROM picked p JOIN g01 ON g01.lga_code = p.lga_code JOIN g02 ON g02.lga_code = p.lga_code
"""
    ),
    "best_listing_type": _with(
        f"""
, mart AS ({_MART_LN_C}),
top5 AS (
  SELECT listing_neighbourhood FROM (
    SELECT listing_neighbourhood, avg(avg_rev) AS m FROM mart
    WHERE {_WINDOW} AND listing_neighbourhood IS NOT NULL GROUP BY 1)
  WHERE m IS NOT NULL ORDER BY m DESC, listing_neighbourhood LIMIT 5),
stays AS (
  SELECT listing_neighbourhood, property_type, room_type, accommodates,
    sum(number_of_stays)::BIGINT AS total_stays
  FROM fact_c WHERE {_WINDOW} AND listing_neighbourhood IN (SELECT * FROM top5)
  GROUP BY ALL HAVING sum(number_of_stays) IS NOT NULL)
SELECT * EXCLUDE (r) FROM (
  SELECT *, rank() OVER (PARTITION BY listing_neighbourhood ORDER BY total_stays DESC) AS r FROM stays)
WHERE r = 1
"""
    ),
    "mortgage_coverage_by_lga": _with(_COVERAGE + " SELECT * FROM cov_pct"),
    "mortgage_coverage": _with(
        _COVERAGE + " SELECT * FROM cov_pct ORDER BY coverage_percentage DESC, lga_code LIMIT 1"
    ),
    "lga_monthly_occupancy": _with(
        """
SELECT b.lga_code, f.month_year,
  count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30) AS active_listings,
  coalesce(sum(number_of_stays) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)::BIGINT
    AS booked_nights,
  30 * count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30) AS available_nights,
  coalesce(sum(number_of_stays) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)::DOUBLE
    / nullif(30 * count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)
    AS occupancy_rate
FROM fact_c f LEFT JOIN bridge b ON b.name = f.listing_neighbourhood GROUP BY b.lga_code, f.month_year
"""
    ),
    "review_scores_by_neighbourhood": _with(
        """
, newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY month_year DESC) AS rn
                 FROM latest) WHERE rn = 1)
SELECT listing_neighbourhood, count(*) AS listings, count(review_scores_rating) AS rated_listings,
  avg(review_scores_rating) AS avg_rating, avg(review_scores_accuracy) AS avg_accuracy,
  avg(review_scores_cleanliness) AS avg_cleanliness, avg(review_scores_checkin) AS avg_checkin,
  avg(review_scores_communication) AS avg_communication, avg(review_scores_value) AS avg_value
FROM newest GROUP BY listing_neighbourhood
"""
    ),
    "listing_lifecycle": _with(
        """
SELECT listing_id, min(month_year) AS first_month, max(month_year) AS last_month,
  count(DISTINCT month_year) AS months_present,
  (date_diff('month', min(month_year), max(month_year)) + 1 - count(DISTINCT month_year))::BIGINT
    AS gap_months,
  max(month_year) = (SELECT max(month_year) FROM fact_c) AS still_listed
FROM fact_c GROUP BY listing_id
"""
    ),
    "superhost_transitions": _with(
        """
SELECT host_id, month_year, CASE WHEN host_is_superhost THEN 'gained' ELSE 'lost' END AS change
FROM (SELECT *, lag(host_is_superhost) OVER (PARTITION BY host_id ORDER BY month_year) AS prev
      FROM dim_host_m WHERE host_is_superhost IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> host_is_superhost
"""
    ),
    "snapshot_listings": _with(
        """
, marked AS (
  SELECT listing_id, price, availability_30, number_of_reviews, review_scores_rating, month_year,
    lag(month_year) OVER w IS NULL
    OR lag(price) OVER w IS DISTINCT FROM price
    OR lag(availability_30) OVER w IS DISTINCT FROM availability_30
    OR lag(number_of_reviews) OVER w IS DISTINCT FROM number_of_reviews
    OR lag(review_scores_rating) OVER w IS DISTINCT FROM review_scores_rating AS opens
  FROM latest WINDOW w AS (PARTITION BY listing_id ORDER BY month_year))
SELECT listing_id, price, availability_30, number_of_reviews, review_scores_rating,
  month_year AS valid_from,
  lead(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS valid_to
FROM marked WHERE opens
"""
    ),
    "late_scrape_rows": """
SELECT listing_id, scrape_id, source_file, d AS scraped_date, date_trunc('month', d)::DATE AS scraped_month,
  make_date(substr(source_file, 4, 4)::INT, substr(source_file, 1, 2)::INT, 1) AS file_month
FROM (SELECT *, TRY_STRPTIME(scraped_date, '%Y-%m-%d')::DATE AS d FROM listing_scrapes)
WHERE d IS NOT NULL
  AND date_trunc('month', d)::DATE <> make_date(substr(source_file, 4, 4)::INT, substr(source_file, 1, 2)::INT, 1)
""",
    "multi_scrape_listing_months": """
SELECT listing_id, m AS month_year, count(DISTINCT scrape_id) AS scrape_runs, count(*) AS row_count
FROM (SELECT listing_id, scrape_id,
        date_trunc('month', TRY_STRPTIME(scraped_date, '%Y-%m-%d'))::DATE AS m
      FROM listing_scrapes WHERE listing_id IS NOT NULL)
WHERE m IS NOT NULL GROUP BY ALL HAVING count(DISTINCT scrape_id) > 1
""",
    "raw_duplicate_rows": """
SELECT listing_id, scrape_id, source_file, count(*) AS copies
FROM listing_scrapes GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(
        "listing_id scrape_id scraped_date host_id host_name host_since host_is_superhost "
        "host_neighbourhood listing_neighbourhood property_type room_type accommodates price "
        "has_availability availability_30 number_of_reviews review_scores_rating "
        "review_scores_accuracy review_scores_cleanliness review_scores_checkin "
        "review_scores_communication review_scores_value source_file".split()
    )),
}



_FILE_MONTH = "make_date(substr(source_file, 4, 4)::INT, substr(source_file, 1, 2)::INT, 1)"
_RAW_COLUMNS = (
    "listing_id, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, "
    "host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, "
    "has_availability, availability_30, number_of_reviews, review_scores_rating, "
    "review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, "
    "review_scores_communication, review_scores_value, source_file"
)
_RAW_WITH_MONTH = f"SELECT {_RAW_COLUMNS}, {_FILE_MONTH} AS load_month FROM listing_scrapes"


def _present(c: str) -> str:
    return f"NOT {_missing(c)}"


def _out(c: str, lo: int, hi: int, parsed: str) -> str:
    return f"({parsed} IS NOT NULL AND NOT ({parsed} BETWEEN {lo} AND {hi}))"


_RULES = f"""
CASE
  WHEN listing_id IS NULL THEN 'missing_listing_id'
  WHEN TRY_STRPTIME(scraped_date, '%Y-%m-%d') IS NULL THEN 'bad_scraped_date'
  WHEN {_present('host_since')} AND NOT coalesce(regexp_full_match(host_since, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       AND TRY_STRPTIME(host_since, '%d/%m/%Y') IS NOT NULL, FALSE) THEN 'bad_host_since'
  WHEN ({_present('host_is_superhost')} AND host_is_superhost NOT IN ('t', 'f'))
    OR ({_present('has_availability')} AND has_availability NOT IN ('t', 'f')) THEN 'bad_flag'
  WHEN ({_present('accommodates')} AND NOT regexp_full_match(accommodates, '[0-9]+(\\.0)?'))
    OR ({_present('availability_30')} AND NOT regexp_full_match(availability_30, '[0-9]+(\\.0)?'))
    OR ({_present('number_of_reviews')} AND NOT regexp_full_match(number_of_reviews, '[0-9]+(\\.0)?'))
    THEN 'bad_integer'
  WHEN {_present('price')} AND (NOT {_dec_ok('price')}
    OR NOT TRY_CAST(price AS DECIMAL(38,10)) BETWEEN 0 AND 10000) THEN 'bad_price'
  WHEN {_out('availability_30', 0, 30, _int('availability_30'))} THEN 'bad_availability'
  WHEN ({_present('review_scores_rating')} AND NOT {_dec_ok('review_scores_rating')})
    OR {_out('r', 0, 100, f"CASE WHEN {_dec_ok('review_scores_rating')} THEN TRY_CAST(review_scores_rating AS DOUBLE) END")}
    {''.join(f" OR {_out(c, 0, 10, f'CASE WHEN {_dec_ok(c)} THEN TRY_CAST({c} AS DOUBLE) END')}" for c in list(_SCORES)[1:])}
    THEN 'bad_score'
END
"""


def _violation_rows() -> str:
    checks = [("listing_id", "not_null", "listing_id IS NULL")]
    checks.append(("scraped_date", "unparseable", f"{_present('scraped_date')} AND TRY_STRPTIME(scraped_date, '%Y-%m-%d') IS NULL"))
    checks.append(("host_since", "unparseable", f"{_present('host_since')} AND NOT coalesce(regexp_full_match(host_since, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND TRY_STRPTIME(host_since, '%d/%m/%Y') IS NOT NULL, FALSE)"))
    for c in ("host_is_superhost", "has_availability"):
        checks.append((c, "unparseable", f"{_present(c)} AND {c} NOT IN ('t', 'f')"))
    for c in ("accommodates", "availability_30", "number_of_reviews"):
        checks.append((c, "unparseable", f"{_present(c)} AND NOT regexp_full_match({c}, '[0-9]+(\\.0)?')"))
    for c in ["price", *_SCORES]:
        checks.append((c, "unparseable", f"{_present(c)} AND NOT {_dec_ok(c)}"))
    checks.append(("price", "out_of_range", f"{_dec_ok('price')} AND NOT TRY_CAST(price AS DECIMAL(38,10)) BETWEEN 0 AND 10000"))
    checks.append(("availability_30", "out_of_range", _out("a", 0, 30, _int("availability_30"))))
    for c, hi in _SCORES.items():
        checks.append((c, "out_of_range", f"{_dec_ok(c)} AND NOT TRY_CAST({c} AS DOUBLE) BETWEEN 0 AND {hi}"))
    parts = [
        f"SELECT '{c}' AS column_name, '{r}' AS rule, count(*) FILTER (WHERE coalesce({cond}, FALSE)) AS violations FROM listing_scrapes"
        for c, r, cond in checks
    ]
    return "\nUNION ALL\n".join(parts)


_AGE_BANDS = (
    "age_0_4_yr", "age_5_14_yr", "age_15_19_yr", "age_20_24_yr", "age_25_34_yr", "age_35_44_yr",
    "age_45_54_yr", "age_55_64_yr", "age_65_74_yr", "age_75_84_yr", "age_85ov",
)

_AGES = "\nUNION ALL\n".join(
    f"SELECT TRY_CAST(regexp_replace(lga_code_2016, '[^0-9]', '', 'g') AS INTEGER) AS lga_code, "
    f"'{b}' AS band, ({_int(b + '_p')})::BIGINT AS persons FROM census_g01"
    for b in _AGE_BANDS
)

QUERIES.update(
    {
        "load_monthly_listings": _RAW_WITH_MONTH,
        "reload_listing_month": _RAW_WITH_MONTH,
        "fact_month_rebuild": QUERIES["fact_listings"],
        "snapshot_listings_incremental": QUERIES["snapshot_listings"],
        "dim_host_monthly": _with("SELECT * FROM dim_host_m"),
        "quarantine_listing_rows": f"""
SELECT listing_id, scrape_id, source_file, reason FROM (SELECT *, {_RULES} AS reason FROM listing_scrapes)
WHERE reason IS NOT NULL
""",
        "column_rule_violations": _violation_rows(),
        "load_reconciliation": f"""
SELECT source_file, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_scrapes d WHERE d.source_file = l.source_file)) AS repeated_rows,
  count(listing_id) AS silver_rows, count(DISTINCT listing_id) AS distinct_listings,
  count(*) FILTER (WHERE date_trunc('month', TRY_STRPTIME(scraped_date, '%Y-%m-%d'))::DATE <> {_FILE_MONTH}) AS late_rows
FROM listing_scrapes l GROUP BY source_file
""",
        "lga_age_distribution": f"""
WITH a AS ({_AGES})
SELECT lga_code, band, persons,
  persons::DOUBLE / nullif(sum(persons) OVER (PARTITION BY lga_code), 0) AS share
FROM a WHERE lga_code IS NOT NULL
""",
        "listing_churn_by_month": _with(
            """
, p AS (SELECT DISTINCT listing_id, month_year FROM fact_c),
m AS (
  SELECT month_year,
    lag(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS prev,
    lead(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS nxt
  FROM p),
per AS (
  SELECT month_year, count(*) AS listings, count(*) FILTER (WHERE prev IS NULL) AS new_listings,
    count(*) FILTER (WHERE prev = month_year - INTERVAL 1 MONTH) AS continuing,
    count(*) FILTER (WHERE prev < month_year - INTERVAL 1 MONTH) AS "returning"
  FROM m GROUP BY month_year),
dep AS (
  SELECT (month_year + INTERVAL 1 MONTH)::DATE AS month_year, count(*) AS departed
  FROM m WHERE nxt IS NULL OR nxt > month_year + INTERVAL 1 MONTH GROUP BY 1)
SELECT per.month_year, listings, new_listings, continuing, "returning", coalesce(departed, 0) AS departed
FROM per LEFT JOIN dep USING (month_year)
"""
        ),
        "neighbourhood_rolling_stays": _with(
            """
, g AS (
  SELECT listing_neighbourhood, month_year, coalesce(sum(number_of_stays), 0)::BIGINT AS total_stays
  FROM fact_c GROUP BY ALL)
SELECT a.listing_neighbourhood, a.month_year, a.total_stays,
  (SELECT sum(b.total_stays) FROM g b
   WHERE b.listing_neighbourhood IS NOT DISTINCT FROM a.listing_neighbourhood
     AND b.month_year BETWEEN a.month_year - INTERVAL 2 MONTH AND a.month_year)::BIGINT AS rolling_3m_stays
FROM g a
"""
        ),
        "neighbourhood_month_gaps": _with(
            """
, span AS (
  SELECT listing_neighbourhood, min(month_year) AS f, max(month_year) AS l
  FROM fact_c WHERE listing_neighbourhood IS NOT NULL GROUP BY 1),
months AS (
  SELECT listing_neighbourhood, unnest(generate_series(f, l, INTERVAL 1 MONTH))::DATE AS missing_month
  FROM span)
SELECT * FROM months m WHERE NOT EXISTS (
  SELECT 1 FROM fact_c f WHERE f.listing_neighbourhood = m.listing_neighbourhood
    AND f.month_year = m.missing_month)
"""
        ),
        "listing_price_changes": _with(
            """
, marked AS (
  SELECT listing_id, price, availability_30, number_of_reviews, review_scores_rating, month_year,
    lag(month_year) OVER w IS NULL
    OR lag(price) OVER w IS DISTINCT FROM price
    OR lag(availability_30) OVER w IS DISTINCT FROM availability_30
    OR lag(number_of_reviews) OVER w IS DISTINCT FROM number_of_reviews
    OR lag(review_scores_rating) OVER w IS DISTINCT FROM review_scores_rating AS opens
  FROM latest WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)),
v AS (
  SELECT listing_id, month_year AS valid_from, price,
    lag(price) OVER (PARTITION BY listing_id ORDER BY month_year) AS old_price,
    row_number() OVER (PARTITION BY listing_id ORDER BY month_year) AS n
  FROM marked WHERE opens)
SELECT listing_id, valid_from AS changed_on, old_price, price AS new_price,
  CASE WHEN old_price IS NULL OR price IS NULL OR old_price = 0 THEN NULL
       ELSE (price - old_price)::DOUBLE * 100 / old_price::DOUBLE END AS pct_change
FROM v WHERE n > 1 AND old_price IS DISTINCT FROM price
"""
        ),
        "listing_history_as_of": _with(
            """
, marked AS (
  SELECT listing_id, price, availability_30, number_of_reviews, review_scores_rating, month_year,
    lag(month_year) OVER w IS NULL
    OR lag(price) OVER w IS DISTINCT FROM price
    OR lag(availability_30) OVER w IS DISTINCT FROM availability_30
    OR lag(number_of_reviews) OVER w IS DISTINCT FROM number_of_reviews
    OR lag(review_scores_rating) OVER w IS DISTINCT FROM review_scores_rating AS opens
  FROM latest WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)),
h AS (
  SELECT *, month_year AS valid_from,
    lead(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS valid_to
  FROM marked WHERE opens)
SELECT f.listing_id, f.month_year, h.valid_from AS version_valid_from, h.price AS hist_price,
  h.availability_30 AS hist_availability_30, h.number_of_reviews AS hist_number_of_reviews,
  h.review_scores_rating AS hist_review_scores_rating
FROM fact_c f JOIN h ON f.listing_id = h.listing_id AND h.valid_from <= f.month_year
  AND (h.valid_to IS NULL OR f.month_year < h.valid_to)
"""
        ),
    }
)


QUERIES.update(
    {
        "silver_layer_build": _with(
            """
SELECT 'silver_listings' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'silver_census_g01', count(*) FROM g01
UNION ALL SELECT 'silver_census_g02', count(*) FROM g02
UNION ALL SELECT 'silver_lga_codes', count(*) FROM codes
UNION ALL SELECT 'silver_lga_suburbs', count(*) FROM sub
"""
        ),
        "key_integrity_check": _with(
            """
SELECT 'duplicate_listing_month' AS check_name, count(*) AS violations FROM (
  SELECT listing_id, month_year FROM fact GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dim_host_duplicate_key', count(*) FROM (
  SELECT host_id FROM dim_host GROUP BY host_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_property_type_duplicate_key', count(*) FROM (
  SELECT listing_id FROM dim_pt GROUP BY listing_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_orphan_host', count(*) FROM fact f
  WHERE f.host_id IS NULL OR f.host_id NOT IN (SELECT host_id FROM dim_host)
UNION ALL SELECT 'fact_unmapped_neighbourhood', count(*) FROM fact f
  WHERE f.listing_neighbourhood IS NULL OR f.listing_neighbourhood NOT IN (
    SELECT name FROM bridge WHERE lga_code IS NOT NULL)
UNION ALL SELECT 'suburb_in_several_lgas', count(*) FROM (
  SELECT suburb_name FROM sub GROUP BY suburb_name HAVING count(DISTINCT lga_name) > 1)
UNION ALL SELECT 'census_unknown_lga', count(*) FROM (
  SELECT DISTINCT lga_code FROM g02 WHERE lga_code IS NOT NULL
    AND lga_code NOT IN (SELECT lga_code FROM codes))
UNION ALL SELECT 'lga_without_census', count(*) FROM (
  SELECT DISTINCT lga_code FROM codes WHERE lga_code IS NOT NULL
    AND lga_code NOT IN (SELECT lga_code FROM g02 WHERE lga_code IS NOT NULL))
"""
        ),
    }
)


QUERIES.update(
    {
        "superhost_revenue_gap": _with(
            """
, r AS (
  SELECT b.lga_code, f.month_year, d.host_is_superhost AS s, f.has_availability AS a,
    f.estimated_revenue AS rev
  FROM fact_c f JOIN dim_host_m d ON f.host_id = d.host_id AND f.month_year = d.month_year
  JOIN bridge b ON b.name = f.listing_neighbourhood
  WHERE b.lga_code IS NOT NULL AND d.host_is_superhost IS NOT NULL),
g AS (
  SELECT lga_code, month_year,
    count(*) FILTER (WHERE s AND a) AS superhost_active_listings,
    count(*) FILTER (WHERE NOT s AND a) AS other_active_listings,
    sum(rev) FILTER (WHERE s)::DOUBLE / nullif(count(*) FILTER (WHERE s AND a), 0)
      AS superhost_revenue_per_active_listing,
    sum(rev) FILTER (WHERE NOT s)::DOUBLE / nullif(count(*) FILTER (WHERE NOT s AND a), 0)
      AS other_revenue_per_active_listing
  FROM r GROUP BY ALL)
SELECT *, superhost_revenue_per_active_listing - other_revenue_per_active_listing AS revenue_gap FROM g
"""
        ),
        "occupancy_by_property_type": _with(
            """
SELECT property_type, room_type, month_year,
  count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30) AS active_listings,
  coalesce(sum(number_of_stays) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)::BIGINT
    AS booked_nights,
  30 * count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30) AS available_nights,
  coalesce(sum(number_of_stays) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)::DOUBLE
    / nullif(30 * count(*) FILTER (WHERE has_availability AND availability_30 BETWEEN 0 AND 30), 0)
    AS occupancy_rate
FROM fact_c GROUP BY ALL
"""
        ),
    }
)


QUERIES["price_change_by_neighbourhood"] = _with(
    """
, m AS (
  SELECT listing_neighbourhood, month_year,
    lag(month_year) OVER w IS NOT NULL AS compared,
    price IS DISTINCT FROM lag(price) OVER w AS changed
  FROM latest WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)),
g AS (
  SELECT listing_neighbourhood, month_year, count(*) AS listings,
    count(*) FILTER (WHERE compared) AS compared_listings,
    count(*) FILTER (WHERE compared AND changed) AS price_changes
  FROM m GROUP BY ALL)
SELECT *, price_changes::DOUBLE / nullif(compared_listings, 0) AS change_share FROM g
"""
)

QUERIES["host_tenure_revenue"] = _with(
    """
, r AS (
  SELECT f.*, datediff('month', h.host_since, f.month_year) AS months
  FROM fact_c f LEFT JOIN dim_host_m h USING (host_id, month_year)),
g AS (
  SELECT CASE WHEN months >= 0 THEN (months // 12)::INTEGER END AS tenure_years,
    count(DISTINCT host_id) AS hosts,
    count(*) FILTER (WHERE has_availability) AS active_listing_months,
    sum(estimated_revenue)::DECIMAL(38,2) AS estimated_revenue
  FROM r GROUP BY ALL)
SELECT *, estimated_revenue::DOUBLE / nullif(active_listing_months, 0) AS revenue_per_active_listing FROM g
"""
)

QUERIES["matched_listing_price_index"] = _with(
    """
, pairs AS (
  SELECT a.listing_neighbourhood AS name, a.month_year, ln(a.price::DOUBLE / b.price::DOUBLE) AS ratio
  FROM fact_c a JOIN fact_c b ON a.listing_id = b.listing_id AND b.month_year = a.month_year - INTERVAL 1 MONTH
  WHERE a.price > 0 AND b.price > 0),
g AS (
  SELECT lga_code, month_year, count(*) AS matched_listings, avg(ratio) AS change
  FROM pairs JOIN bridge USING (name) WHERE lga_code IS NOT NULL GROUP BY ALL)
SELECT lga_code, month_year, matched_listings, exp(change) AS monthly_change,
  100 * exp(sum(change) OVER (PARTITION BY lga_code ORDER BY month_year)) AS price_index
FROM g
"""
)

# Exact counts; the query's are exact too up to 16,384 hosts.
QUERIES["shared_hosts_by_neighbourhood"] = _with(
    """
, h AS (
  SELECT DISTINCT upper(trim(listing_neighbourhood)) AS name, month_year, host_id
  FROM fact_c WHERE host_id IS NOT NULL AND listing_neighbourhood IS NOT NULL),
spans AS (SELECT * FROM h UNION ALL SELECT DISTINCT name, NULL::DATE, host_id FROM h),
sizes AS (SELECT name, month_year, count(*) AS n FROM spans GROUP BY ALL),
common AS (
  SELECT a.month_year, a.name AS a, b.name AS b, count(*) AS n
  FROM spans a JOIN spans b ON a.month_year IS NOT DISTINCT FROM b.month_year AND a.host_id = b.host_id AND a.name < b.name
  GROUP BY ALL)
SELECT a.month_year, a.name AS neighbourhood_a, b.name AS neighbourhood_b, coalesce(c.n, 0) AS shared_hosts,
  a.n + b.n - coalesce(c.n, 0) AS either_hosts
FROM sizes a JOIN sizes b ON a.month_year IS NOT DISTINCT FROM b.month_year AND a.name < b.name
LEFT JOIN common c ON c.a = a.name AND c.b = b.name AND c.month_year IS NOT DISTINCT FROM a.month_year
"""
)

# The marts' totals, each cause counted over the literal rows.
QUERIES["mart_difference_causes"] = _with(
    """
, steps AS (
  SELECT 'written' AS step, listing_neighbourhood, month_year, has_availability, number_of_stays FROM fact JOIN dim_host USING (host_id)
  UNION ALL
  SELECT 'once', listing_neighbourhood, month_year, has_availability, number_of_stays FROM fact WHERE host_id IS NOT NULL
  UNION ALL
  SELECT 'distinct', listing_neighbourhood, date_trunc('month', scraped_date)::DATE, has_availability, 30 - availability_30
  FROM (SELECT DISTINCT * FROM silver) WHERE host_id IS NOT NULL
  UNION ALL
  SELECT 'latest', listing_neighbourhood, month_year, has_availability, number_of_stays
  FROM fact_c JOIN dim_host_m USING (host_id, month_year)),
figures AS (
  SELECT step, listing_neighbourhood, month_year, 'total_listings' AS measure, count(*) AS v FROM steps GROUP BY ALL
  UNION ALL
  SELECT step, listing_neighbourhood, month_year, 'total_stays', coalesce(sum(number_of_stays) FILTER (WHERE has_availability), 0)
  FROM steps GROUP BY ALL),
side AS (
  SELECT listing_neighbourhood, month_year, measure,
    coalesce(max(v) FILTER (WHERE step = 'written'), 0) AS w, coalesce(max(v) FILTER (WHERE step = 'once'), 0) AS o,
    coalesce(max(v) FILTER (WHERE step = 'distinct'), 0) AS d, coalesce(max(v) FILTER (WHERE step = 'latest'), 0) AS l
  FROM figures GROUP BY ALL HAVING count(*) FILTER (WHERE step = 'written') > 0)
SELECT listing_neighbourhood, month_year, measure, w::BIGINT AS as_written, (w - o)::BIGINT AS host_variants,
  (o - d)::BIGINT AS repeated_rows, (d - l)::BIGINT AS other_scrapes, l::BIGINT AS corrected
FROM side
"""
)


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
