"""DuckDB SQL queries that define the expected report results over the input tables."""

from tillhouse.plans.runs.sql import CUSTOMERS, PURCHASES, latest_per_key_sql

ORDERS = f"""(
    SELECT cust_type, unique_id, segment_id, category, day, amount, coalesce(amount, 0) AS value
    FROM {PURCHASES} JOIN {CUSTOMERS} USING (cust_type, unique_id)
)"""

KPI_CLV = f"""
SELECT cust_type, unique_id, sum(value) AS total_amount, count(*) AS total_orders,
    (max(day) - min(day))::INT AS lifetime_days
FROM {ORDERS} GROUP BY ALL
"""

KPI_AVG_CAT_ORDERS = f"""
SELECT category, sum(value) AS total_spent, count(*) AS total_orders, avg(value) AS avg_order_value
FROM {ORDERS} GROUP BY ALL
"""

KPI_PURCHASE_FREQUENCY = f"""
SELECT day AS order_date, count(*) AS order_count FROM {ORDERS} WHERE day IS NOT NULL GROUP BY ALL
"""

KPI_SEGMENT_VALUE = f"""
SELECT segment_id, sum(value) AS total_spent, count(*) AS total_orders,
    rank() OVER (ORDER BY round(sum(value), 2) DESC) AS spend_rank
FROM {ORDERS} GROUP BY segment_id
"""

RECENT_TRANSACTIONS = f"""
SELECT transaction_id, (row_number() OVER (ORDER BY day DESC, transaction_id))::INT AS list_rank,
    day AS date_purchased, category, unit_price, quantity, coalesce(amount, 0) AS order_value
FROM {PURCHASES} WHERE day >= (SELECT max(run_at)::DATE - 365 FROM run_transactions)
QUALIFY list_rank <= 50
"""


def _leaderboard_sql(
    table: str, key: str, purchase_filter: str, attributes: str
) -> str:
    return f"""
SELECT {key}, (row_number() OVER (ORDER BY round(coalesce(spent, 0), 2) DESC, {key}))::INT AS list_rank,
    coalesce(spent, 0) AS total_sum, {attributes}
FROM {latest_per_key_sql(table, key)}
LEFT JOIN (SELECT {key}, sum(amount) AS spent FROM {PURCHASES} WHERE {purchase_filter} GROUP BY ALL) USING ({key})
QUALIFY list_rank <= 20
"""


TOP_PRODUCTS_BY_SALES = _leaderboard_sql(
    "run_products",
    "product_id",
    "true",
    "category, unit_price, stock, lead_days, ordering_cost, holding_cost_per_unit, eoq",
)

TOP_CUST1_BY_SPEND = _leaderboard_sql(
    "run_cust1",
    "unique_id",
    "cust_type = 'Cust1'",
    "age, gender, city_category, stay_in_current_city_years, marital_status, visit_prob",
)

TOP_CUST2_BY_SPEND = _leaderboard_sql(
    "run_cust2", "unique_id", "cust_type = 'Cust2'", "branch, city, gender"
)

PRODUCT_DAILY_SALES = f"""
WITH sold AS (
    SELECT product_id, day, sum(amount) AS sales FROM {PURCHASES}
    WHERE day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT product_id, unnest(generate_series(min(day), (SELECT max(day) FROM sold), INTERVAL 1 DAY))::DATE AS day
    FROM sold GROUP BY product_id
)
SELECT product_id, day, coalesce(sales, 0) AS daily_sales,
    sum(coalesce(sales, 0)) OVER (PARTITION BY product_id ORDER BY day) AS cumulative_sales
FROM calendar LEFT JOIN sold USING (product_id, day)
"""
