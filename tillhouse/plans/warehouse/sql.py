"""DuckDB reference queries that compute the expected output of each warehouse job from the input tables."""

from tillhouse.plans.runs.sql import (
    CUSTOMERS,
    RAW_TRANSACTIONS,
    RAW_IDS,
    CUSTOMER_SNAPSHOTS,
    PRODUCTS,
    PURCHASES,
)

UPSERT_CUSTOMERS = f"""
SELECT lower(cust_type) AS source_system, unique_id, segment_id, gender, age, city_category,
    stay_in_current_city_years, marital_status, visit_prob, branch, city, customer_type, payment_method, run_id,
    min(run_at) OVER customer AS created_at, run_at AS updated_at
FROM (SELECT DISTINCT * FROM {CUSTOMER_SNAPSHOTS})
WINDOW customer AS (PARTITION BY cust_type, unique_id)
QUALIFY run_at = max(run_at) OVER customer
"""

UPSERT_PRODUCTS = """
SELECT product_id, category, unit_price, stock, lead_days, ordering_cost, holding_cost_per_unit, eoq, run_id,
    min(run_at) OVER product AS created_at, run_at AS updated_at
FROM (SELECT DISTINCT * FROM run_products WHERE category IS NOT NULL AND unit_price IS NOT NULL)
WINDOW product AS (PARTITION BY product_id)
QUALIFY run_at = max(run_at) OVER product
"""

DIM_CUSTOMERS = f"""
SELECT source_system, unique_id, row_number() OVER (ORDER BY created_at, source_system, unique_id) AS customer_id,
    if(source_system = 'cust1', unique_id, NULL) AS cust1_id, if(source_system = 'cust2', unique_id, NULL) AS cust2_id,
    segment_id, run_id, created_at AS signup_date
FROM ({UPSERT_CUSTOMERS})
"""

_KEYED_CUSTOMERS = f"(SELECT 'C' || source_system[2:] AS cust_type, * EXCLUDE (run_id) FROM ({DIM_CUSTOMERS}))"

WAREHOUSE_LOAD_INCREMENTAL = f"""
SELECT transaction_id, customer_id, cust_type, unique_id, product_id, unit_price, quantity, day AS date_purchased,
    category, run_id
FROM {RAW_TRANSACTIONS} t JOIN {_KEYED_CUSTOMERS} USING (cust_type, unique_id)
WHERE signup_date <= run_at AND (t.date_purchased IS NULL OR day IS NOT NULL)
    AND (product_id IS NULL OR EXISTS (
        FROM run_products p
        WHERE p.product_id = t.product_id AND p.run_at <= t.run_at AND p.category IS NOT NULL
            AND p.unit_price IS NOT NULL
    ))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_at) = 1
"""

STAR_SCHEMA_BUILD = f"""
SELECT transaction_id, strftime(day, '%Y%m%d')::INT AS date_key, customer_id, source_system, unique_id, segment_id,
    product_id, quantity, unit_price, category, amount AS total_amount
FROM {PURCHASES} JOIN {_KEYED_CUSTOMERS} USING (cust_type, unique_id)
"""

FCT_ORDER_INCREMENTAL = f"""
SELECT transaction_id, strftime(day, '%Y%m%d')::INT AS date_key, cust_type, unique_id, product_id, segment_id,
    quantity, unit_price, category, t.run_id
FROM {RAW_TRANSACTIONS} t JOIN {CUSTOMERS} USING (cust_type, unique_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id, day, cust_type, unique_id, product_id ORDER BY t.run_at) = 1
"""

DIM_DATE = """
SELECT real_date, strftime(real_date, '%Y%m%d')::INT AS date_key, year(real_date)::INT AS year,
    month(real_date)::INT AS month, day(real_date)::INT AS day, rpad(dayname(real_date), 9, ' ') AS weekday_name
FROM (
    SELECT unnest(range(DATE '2023-01-01', max(run_at)::DATE, INTERVAL 1 DAY))::DATE AS real_date FROM run_transactions
)
"""


def _latest_folder_sql(table: str, key: str) -> str:
    return f"""(SELECT * FROM {table} WHERE run_at::DATE = (FROM newest)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_at) = 1)"""


_LATEST_FOLDER_CTES = f"""
newest AS (SELECT max(run_at)::DATE FROM {RAW_IDS}),
customers AS {_latest_folder_sql(CUSTOMER_SNAPSHOTS, "cust_type, unique_id")},
products AS (
    SELECT *, category IS NOT NULL AND unit_price IS NOT NULL AS ok
    FROM {_latest_folder_sql("run_products", "product_id")}
),
transactions AS (
    SELECT transaction_id, c.unique_id IS NOT NULL AND (t.product_id IS NULL OR p.ok IS TRUE)
        AND (date_purchased IS NULL OR day IS NOT NULL) AS ok
    FROM {_latest_folder_sql(RAW_TRANSACTIONS, "transaction_id")} t
    LEFT JOIN customers c ON c.cust_type = t.cust_type AND c.unique_id = t.unique_id
    LEFT JOIN products p ON p.product_id = t.product_id
)
"""

WAREHOUSE_LOAD_LATEST = f"""
WITH {_LATEST_FOLDER_CTES}
SELECT 'transactions' AS table_name, count(*) FILTER (ok) AS row_count, count(*) FILTER (NOT ok) AS rejected_count,
    coalesce(max(transaction_id) FILTER (ok), 0) AS max_id FROM transactions
UNION ALL
SELECT 'products', count(*) FILTER (ok), count(*) FILTER (NOT ok), coalesce(max(product_id) FILTER (ok), 0)
FROM products
UNION ALL SELECT 'cust1', count(*), 0, coalesce(max(unique_id), 0) FROM customers WHERE cust_type = 'Cust1'
UNION ALL SELECT 'cust2', count(*), 0, coalesce(max(unique_id), 0) FROM customers WHERE cust_type = 'Cust2'
UNION ALL SELECT 'customers_lookup', count(*), 0, NULL FROM customers
"""

WAREHOUSE_REFRESH = f"""
WITH {_LATEST_FOLDER_CTES},
models AS (
    SELECT 'fct_order' AS model, count(*) AS row_count, 0::BIGINT AS failing_rows FROM transactions WHERE ok
    UNION ALL SELECT 'dim_customers', count(*), 0 FROM customers
    UNION ALL SELECT 'dim_cust1_ext', count(*), count(*) - count(segment_id) FROM customers WHERE cust_type = 'Cust1'
    UNION ALL SELECT 'dim_cust2_ext', count(*), count(*) - count(segment_id) FROM customers WHERE cust_type = 'Cust2'
    UNION ALL SELECT 'dim_products', count(*), 0 FROM products WHERE ok
    UNION ALL SELECT 'dim_date', greatest((FROM newest) - DATE '2023-01-01', 0), 0
)
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status FROM models
"""


def _customer_extension_sql(source_system: str, attributes: str) -> str:
    return f"""
SELECT customer_id, c.segment_id, {attributes}, signup_date, updated_at AS last_purchase_date
FROM ({UPSERT_CUSTOMERS}) c JOIN ({DIM_CUSTOMERS}) USING (source_system, unique_id) WHERE source_system = '{source_system}'
"""


DIM_CUST1_EXT = _customer_extension_sql(
    "cust1",
    "age, gender, city_category, stay_in_current_city_years, marital_status, visit_prob",
)

DIM_CUST2_EXT = _customer_extension_sql(
    "cust2", "branch, city, customer_type, gender, payment_method"
)

DIM_PRODUCTS = f"""
SELECT product_id, category, unit_price, stock, lead_days, ordering_cost, holding_cost_per_unit, eoq,
    (SELECT min(run_at) FROM run_products WHERE product_id = p.product_id) AS created_at, run_at AS updated_at
FROM {PRODUCTS} p
"""

STG_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, product_id, unit_price, quantity, day AS date_purchased, category,
    run_at AS created_at, amount AS total_amount
FROM {PURCHASES} JOIN {_KEYED_CUSTOMERS} USING (cust_type, unique_id)
"""

FACT_PARTITIONS_REFRESH = f"""
WITH fact AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, cust_type, unique_id, amount, t.run_at
    FROM {RAW_TRANSACTIONS} t JOIN {CUSTOMERS} USING (cust_type, unique_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id, day, cust_type, unique_id, product_id ORDER BY t.run_at) = 1
)
SELECT date_key, count(*) AS n_rows, count(DISTINCT (cust_type, unique_id)) AS n_customers,
    coalesce(sum(amount), 0) AS sales, count(DISTINCT run_at) AS n_refreshes, max(run_at) AS refreshed_at,
    count(*) FILTER (run_at > first_at) AS backfilled_rows,
    coalesce(date_key = max(date_key) OVER (), false) AS is_latest
FROM (SELECT *, min(run_at) OVER (PARTITION BY date_key) AS first_at FROM fact) GROUP BY date_key
"""

WAREHOUSE_CATALOG_PUBLISH = f"""
WITH orders AS MATERIALIZED (SELECT *, unit_price * quantity AS amount FROM ({WAREHOUSE_LOAD_INCREMENTAL})),
customers AS MATERIALIZED ({DIM_CUSTOMERS}),
figures (names, row_count, has_amount) AS (
    SELECT ['transactions', 'stg_transactions', 'fct_order'], count(*), true FROM orders
    UNION ALL SELECT ['cust1', 'stg_cust1', 'dim_cust1_ext'], count(cust1_id), false FROM customers
    UNION ALL SELECT ['cust2', 'stg_cust2', 'dim_cust2_ext'], count(cust2_id), false FROM customers
    UNION ALL SELECT ['customers_lookup', 'stg_customers_lookup', 'dim_customers'], count(*), false FROM customers
    UNION ALL SELECT ['products', 'stg_products', 'dim_products'], count(*), false FROM ({UPSERT_PRODUCTS})
    UNION ALL SELECT ['dim_date'], count(*), false FROM ({DIM_DATE})
    UNION ALL SELECT ['kpi_clv'], count(DISTINCT customer_id), true FROM orders
    UNION ALL SELECT ['kpi_avg_cat_orders'], count(DISTINCT [category]), true FROM orders
    UNION ALL SELECT ['kpi_purchase_frequency'], count(DISTINCT date_purchased), false FROM orders
    UNION ALL SELECT ['kpi_segment_value'], count(DISTINCT [segment_id]), true
    FROM orders JOIN customers USING (customer_id)
)
SELECT object_name, if(starts_with(object_name, 'stg_'), 'view', 'table') AS kind, row_count,
    if(has_amount, (SELECT coalesce(sum(amount), 0) FROM orders), NULL) AS total_amount
FROM (SELECT *, unnest(names) AS object_name FROM figures)
"""
