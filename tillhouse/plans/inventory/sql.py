"""DuckDB reference queries for the inventory jobs, run on the input tables. The ledger recurses one day at a time."""

from tillhouse.plans.runs.sql import DAILY_METRICS_REPORT, PRODUCTS, PURCHASES

EOQ_PLAN = f"""
WITH repaired AS (
    SELECT product_id, if(unit_price > 0, unit_price, 1) AS unit_price, greatest(coalesce(lead_days, 7),
        1) AS lead_days,
        greatest(coalesce(ordering_cost, 20), 1) AS ordering_cost,
        greatest(coalesce(holding_cost_per_unit, 0.1), 0.01) AS holding_cost_per_unit,
        greatest(coalesce(mean, 1), 1) AS avg_quantity
    FROM {PRODUCTS} LEFT JOIN (SELECT product_id, avg(quantity) AS mean
    FROM {PURCHASES} GROUP BY ALL) USING (product_id)
)
SELECT *, 52 * avg_quantity AS annual_demand,
    sqrt(2 * annual_demand * ordering_cost / holding_cost_per_unit) AS planned_eoq,
    least(floor(planned_eoq), 100)::INT AS start_stock
FROM repaired
"""

RESTOCK_SIGNALS = f"""
SELECT product_id, stock, eoq, greatest(floor(eoq), 50)::BIGINT AS order_quantity, run_at::DATE AS order_date,
    if(lead_days IS NULL, NULL, order_date + greatest(lead_days, 1)) AS arrival_date
FROM {PRODUCTS} WHERE stock < eoq / 2
"""

LEDGER_STEPS = f"""(
    WITH RECURSIVE rules AS (
        SELECT product_id, eoq, greatest(floor(eoq), 50)::BIGINT AS order_size, greatest(lead_days, 1) AS lead
        FROM {PRODUCTS} WHERE eoq > 0 AND lead_days IS NOT NULL
    ),
    wanted AS MATERIALIZED (
        SELECT product_id, day, sum(quantity)::BIGINT AS units FROM {PURCHASES} JOIN rules USING (product_id)
        WHERE day IS NOT NULL AND quantity > 0 GROUP BY ALL
    ),
    steps AS (
        SELECT product_id, min(day) - 1 AS day, NULL::BIGINT AS demand, 0::BIGINT AS sold, 0::BIGINT AS ordered,
            0::BIGINT AS received, least(floor(eoq), 100)::BIGINT AS end_stock, NULL::DATE AS due
        FROM wanted JOIN rules USING (product_id) GROUP BY product_id, eoq
        UNION ALL
        SELECT product_id, today, asked, taken, if(places, order_size, 0), arrives, end_stock - taken + arrives,
            CASE WHEN places THEN today + lead WHEN arrives = 0 THEN due END
        FROM (
            SELECT s.product_id, s.end_stock, s.due, order_size, lead, s.day + 1 AS today, coalesce(units, 0) AS asked,
                least(asked, s.end_stock) AS taken, s.due IS NULL AND s.end_stock - taken < eoq / 2 AS places,
                if(s.due = today, order_size, 0) AS arrives
            FROM steps s JOIN rules USING (product_id)
            LEFT JOIN wanted w ON w.product_id = s.product_id AND w.day = s.day + 1
            WHERE s.day < (SELECT max(day) FROM wanted)
        )
    )
    FROM steps WHERE demand IS NOT NULL
)"""

STOCK_LEDGER = f"""
SELECT product_id, day, demand, sold, demand - sold AS lost, ordered, received, end_stock FROM {LEDGER_STEPS}
"""

STOCKOUT_DAYS = f"""
SELECT day, count(*) AS n_products, count(*) FILTER (end_stock = 0) AS stockout_count,
    stockout_count / n_products AS stockout_rate, sum(lost)::BIGINT AS lost_units,
    avg(stockout_rate) OVER () AS mean_stockout_rate
FROM ({STOCK_LEDGER}) GROUP BY day
"""

STOCKOUT_METRICS_FEED = f"""
SELECT day, step, avg_purchases_cust1 AS cust1_avg_purchase, avg_purchases_cust2 AS cust2_avg_purchase,
    trunc(round(daily_sales, 2))::BIGINT AS total_daily_purchases, total_cust1, total_cust2, total_products,
    coalesce(ledger.stockout_count, 0) AS stockout_count,
    coalesce(ledger.stockout_count / total_products, 0) AS stockout_rate, max(day) OVER () AS latest_date
FROM ({DAILY_METRICS_REPORT}) LEFT JOIN ({STOCKOUT_DAYS}) AS ledger USING (day)
"""

PRICE_PREFERENCE_CHOICE = f"""
WITH requests AS (
    SELECT transaction_id, lower(trim(category, ' ')) AS leaf, unit_price AS preferred FROM {PURCHASES}
    WHERE category IS NOT NULL AND unit_price IS NOT NULL
),
offers AS (
    SELECT product_id, unit_price, coalesce(stock, 0) AS stock, lower(trim(split_part(category, '>', -1), ' ')) AS leaf
    FROM {PRODUCTS} WHERE category IS NOT NULL AND unit_price IS NOT NULL
),
choices AS (
    SELECT transaction_id,
        if(bool_or(unit_price <= preferred), first(product_id
            ORDER BY unit_price, product_id DESC), min(product_id)) AS first_id,
        first(product_id ORDER BY unit_price, product_id) FILTER (stock > 0) AS second_id
    FROM requests LEFT JOIN offers USING (leaf) GROUP BY transaction_id
)
SELECT transaction_id,
    CASE WHEN f.stock > 0 THEN 'first' WHEN second_id IS NOT NULL THEN 'second' ELSE 'none' END AS outcome,
    chosen.product_id, chosen.unit_price
FROM choices LEFT JOIN offers f ON f.product_id = first_id
LEFT JOIN offers chosen ON chosen.product_id = if(f.stock > 0, first_id, second_id)
"""
