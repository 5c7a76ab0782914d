"""DuckDB reference queries that compute the expected shopper and invoice statistics from the input tables."""

from tillhouse.plans.catalog.sql import INVOICE_CUSTOMER_ID, parse_decimal_sql
from tillhouse.plans.quality.sql import parse_date_prefix_sql

SHOPPER_PROFILES = r"""
WITH shoppers AS (
    SELECT user_id, count(*) AS n_purchases, ln(1 + count(*)) AS log_purchases,
        coalesce(sum(purchase * 0.011672908), 0) AS total_usd,
        if(count(*) FILTER (gender = 'M') > 0, 'Male', 'Female') AS gender,
        if(count(*) FILTER (marital_status = 1) > 0, 'Married', 'Single') AS marital_status,
        coalesce(min(occupation) FILTER (occupation > (SELECT min(occupation)
        FROM shopper_purchases)), 21) AS occupation,
        coalesce(min(age) FILTER (age > (SELECT min(age) FROM shopper_purchases)), '0-17') AS age_band
    FROM shopper_purchases WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT * EXCLUDE (ages), try_cast(ages[1] AS INT) AS age_low,
    CASE len(ages) WHEN 0 THEN NULL WHEN 2 THEN try_cast(ages[2] AS INT) ELSE 80 END AS age_high
FROM (SELECT *, regexp_extract_all(age_band, '\d+') AS ages FROM shoppers)
"""

OCCUPATION_MEAN_SPEND = f"""
SELECT occupation, count(*) AS n_users, avg(total_usd) AS mean_spend_usd,
    (row_number() OVER (ORDER BY round(avg(total_usd), 6) DESC, occupation))::INT AS list_rank
FROM ({SHOPPER_PROFILES}) GROUP BY occupation
"""

CATEGORY_SPEND = """
SELECT product_category, count(*) AS n_purchases, coalesce(sum(purchase * 0.011672908), 0) AS total_usd,
    avg(purchase * 0.011672908) AS avg_usd
FROM shopper_purchases WHERE product_category IS NOT NULL GROUP BY ALL
"""

SHOPPER_HISTOGRAMS = f"""
WITH plain AS (
    SELECT unnest(['purchases', 'spend']) AS measure, unnest([n_purchases::DOUBLE, total_usd]) AS x
    FROM ({SHOPPER_PROFILES})
),
measured AS (FROM plain UNION ALL SELECT 'log_' || measure, ln(1 + x) FROM plain WHERE x > -1),
ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM measured GROUP BY measure
),
binned AS (
    SELECT measure, least(floor(30 * (x - low) / (high - low) + 1e-9), 29) AS bin, count(*) AS n
    FROM measured JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, low + (high - low) * bin / 30 AS lower_edge,
    low + (high - low) * (bin + 1) / 30 AS upper_edge, coalesce(n, 0) AS n_users
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN binned USING (measure, bin)
"""

_SHOPPER_VALUES = "\nUNION ALL ".join(
    f"""SELECT user_id, '{name}' AS attribute, {name}::VARCHAR AS value, {name} = min({name}) OVER () AS is_baseline
    FROM shopper_purchases WHERE {name} IS NOT NULL"""
    for name in "gender age occupation city_category stay_in_current_city_years marital_status product_category".split()
)

SHOPPER_INDICATOR_SUMS = f"""
SELECT user_id, attribute || '_' || value AS feature, count(*) AS n_rows
FROM ({_SHOPPER_VALUES}) WHERE user_id IS NOT NULL AND NOT is_baseline GROUP BY ALL
"""

SHOPPER_DEMOGRAPHIC_SHARES = f"""
SELECT attribute, value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM shopper_purchases) AS row_share,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM shopper_purchases) AS user_share
FROM ({_SHOPPER_VALUES}) GROUP BY attribute, value
"""

INVOICE_CUSTOMER_BEHAVIOUR = f"""
SELECT customer_id, count(*) AS n_invoices, count(DISTINCT {parse_date_prefix_sql("dtme")}) AS n_days,
    avg({parse_decimal_sql("quantity")}) AS avg_basket_size, avg(total) AS avg_total
FROM (SELECT DISTINCT *, {INVOICE_CUSTOMER_ID} AS customer_id FROM commerce_invoices)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

ONE_HOT_ENCODE = r"""
WITH dated AS (SELECT *, if(regexp_matches(dtme, '^\d{4}-\d{2}-\d{2}'), dtme, NULL) AS stamp FROM commerce_invoices),
cells AS (
    SELECT DISTINCT invoice_id, unnest(range(11)) AS position, unnest([branch, city, customer_type, gender,
        product_line,
        payment_method, time_of_day, day_name, stamp[9:10], stamp[6:7], stamp[1:4]]) AS value
    FROM dated
),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY position, value) - 1)::INT AS index
    FROM (SELECT DISTINCT position, value FROM cells WHERE value IS NOT NULL)
)
SELECT invoice_id, coalesce(list(index ORDER BY index) FILTER (index IS NOT NULL), []) AS hot_indexes,
    (SELECT count(*) FROM indicators)::INT AS n_indicators
FROM cells LEFT JOIN indicators USING (position, value) GROUP BY invoice_id
"""

TOP_VISIT_DAYS = f"""
SELECT branch, (row_number() OVER (PARTITION BY branch ORDER BY count(*) DESC, day_of_month))::INT AS list_rank,
    day_of_month, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY branch) AS probability
FROM (SELECT branch, day({parse_date_prefix_sql("dtme")})::INT AS day_of_month FROM commerce_invoices)
WHERE branch IS NOT NULL AND day_of_month IS NOT NULL GROUP BY branch, day_of_month QUALIFY list_rank <= 7
"""
