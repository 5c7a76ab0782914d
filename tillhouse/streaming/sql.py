"""DuckDB reference queries over the input tables, giving each streaming job's expected output after all runs."""

from tillhouse.plans.inventory.sql import LEDGER_STEPS
from tillhouse.plans.runs.sql import RAW_TRANSACTIONS, PURCHASES
from tillhouse.plans.warehouse.sql import FCT_ORDER_INCREMENTAL

STREAM_DAILY_METRICS = f"""
SELECT day, count(*) AS n_purchases, coalesce(sum(amount), 0) AS daily_sales,
    coalesce(sum(amount) FILTER (cust_type = 'Cust1'), 0) AS cust1_sales,
    coalesce(sum(amount) FILTER (cust_type = 'Cust2'), 0) AS cust2_sales,
    count(*) FILTER (cust_type = 'Cust1') AS cust1_purchases, count(*) FILTER (cust_type = 'Cust2') AS cust2_purchases
FROM {PURCHASES} WHERE day IS NOT NULL GROUP BY day
"""

STREAM_SINCE_CURSOR = f"""
SELECT DISTINCT (day - DATE '2023-12-31')::INT AS step, transaction_id, day FROM {RAW_TRANSACTIONS} WHERE step > 100
"""

STREAM_INCREMENTAL_FACT = f"SELECT * EXCLUDE (run_id) FROM ({FCT_ORDER_INCREMENTAL})"

STREAM_STOCK_LEDGER = f"""
SELECT product_id, max(day) AS as_of, last(end_stock ORDER BY day) AS end_stock, sum(sold)::BIGINT AS total_sold,
    sum(demand - sold)::BIGINT AS total_lost, count(*) FILTER (ordered > 0) AS n_orders,
    sum(ordered - received)::BIGINT AS open_quantity, last(due ORDER BY day) AS open_due_date
FROM {LEDGER_STEPS} GROUP BY product_id
"""

STREAM_BOUNDED_FEED = STREAM_SINCE_CURSOR

STREAM_DAILY_CLOSE = f"""
WITH horizons AS (SELECT run_at, max(max(day)) OVER (ORDER BY run_at) - 2 AS horizon FROM {RAW_TRANSACTIONS} GROUP BY run_at),
judged AS (
    SELECT day, cust_type, amount, (SELECT min(run_at) FROM horizons WHERE horizon > day) AS closed_at, run_at
    FROM {PURCHASES} WHERE day IS NOT NULL
)
SELECT day, closed_at, count(*) FILTER (NOT late) AS n_purchases,
    coalesce(sum(amount) FILTER (NOT late), 0) AS daily_sales,
    coalesce(sum(amount) FILTER (NOT late AND cust_type = 'Cust1'), 0) AS cust1_sales,
    coalesce(sum(amount) FILTER (NOT late AND cust_type = 'Cust2'), 0) AS cust2_sales,
    count(*) FILTER (late) AS late_purchases, coalesce(sum(amount) FILTER (late), 0) AS late_sales
FROM (SELECT *, coalesce(closed_at < run_at, false) AS late FROM judged) GROUP BY day, closed_at
"""

STREAM_STOCK_EVENTS = f"""
WITH ledger AS MATERIALIZED (FROM {LEDGER_STEPS})
SELECT product_id, day, 'sold_out' AS event, sold AS quantity, 0::BIGINT AS stock_after, NULL::DATE AS due_date
FROM ledger WHERE sold > 0 AND end_stock = received
UNION ALL SELECT product_id, day, 'ordered', ordered, end_stock, due FROM ledger WHERE ordered > 0
UNION ALL SELECT product_id, day, 'received', received, end_stock, day FROM ledger WHERE received > 0
"""
