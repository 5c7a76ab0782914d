"""DuckDB reference queries for the data quality checks, run on the input tables."""

from tillhouse.plans.runs.sql import RAW_TRANSACTIONS, RAW_IDS, VALID_RECORDS
from tillhouse.sources.tables import SCHEMAS


def parse_date_prefix_sql(expr: str) -> str:
    """Build SQL that parses a string's YYYY-MM-DD prefix as a date, yielding null if it is missing or invalid."""
    return rf"""CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d{{2}}-\d{{2}}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime(left({expr}, 10), '%Y-%m-%d')::DATE END"""


def _column_stats_sql(tables: list[str], agg_exprs: str) -> str:
    """Build SQL that returns one row per table column, evaluating ``agg_exprs`` on the column aliased as ``cell``."""
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {agg_exprs} FROM (SELECT {name} AS cell FROM {table})"
        for table in tables
        for name in SCHEMAS[table].names
    )


VALIDATE_RUN_ROWS = f"""
WITH delivered AS (
    SELECT 'run_transactions' AS table_name, transaction_id AS row_id, * FROM {RAW_TRANSACTIONS}
    UNION BY NAME SELECT 'run_cust1' AS table_name, unique_id AS row_id, * FROM run_cust1
    UNION BY NAME SELECT 'run_cust2' AS table_name, unique_id AS row_id, * FROM run_cust2
    UNION BY NAME SELECT 'run_products' AS table_name, product_id AS row_id, * FROM run_products
)
SELECT table_name, row_id, run_at, list_sort(list_distinct([
    if(length(gender) > 10, 'too_long:gender', NULL),
    if(length(stay_in_current_city_years) > 10, 'too_long:stay_in_current_city_years', NULL),
    if(length(marital_status) > 10, 'too_long:marital_status', NULL),
    if(length(city_category) > 20, 'too_long:city_category', NULL),
    if(length(customer_type) > 20, 'too_long:customer_type', NULL),
    if(length(payment_method) > 20, 'too_long:payment_method', NULL),
    if(length(run_id) > 20, 'too_long:run_id', NULL),
    if(length(branch) > 50, 'too_long:branch', NULL),
    if(length(city) > 50, 'too_long:city', NULL),
    if(length(category) > 100, 'too_long:category', NULL),
    if(table_name = 'run_products' AND category IS NULL, 'missing:category', NULL),
    if(table_name = 'run_products' AND unit_price IS NULL, 'missing:unit_price', NULL),
    if(date_purchased IS NOT NULL AND day IS NULL, 'invalid:date_purchased', NULL),
    if(table_name = 'run_transactions' AND coalesce(cust_type, '') NOT IN ('Cust1', 'Cust2'), 'invalid:cust_type', NULL)
])) AS errors
FROM delivered WHERE len(errors) > 0
"""

DQ_DUPLICATE_KEYS = f"""
SELECT 'run_' || file AS table_name, id AS key_id, count(*) AS n_rows, count(DISTINCT run_at) AS n_runs,
    n_rows - if(file = 'transactions', 1, n_runs) AS surplus_rows
FROM {RAW_IDS} GROUP BY file, id HAVING surplus_rows > 0
"""

DQ_NULL_COUNTS = _column_stats_sql(
    ["run_transactions", "run_cust1", "run_cust2", "run_products"],
    "count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS null_count, count(*) = count(cell) AS passed",
)

DQ_ORPHAN_REFERENCES = """
SELECT relation, missing_id, count(*) AS n_rows FROM (
    SELECT 'transaction_cust1' AS relation, unique_id AS missing_id
    FROM run_transactions ANTI JOIN run_cust1 USING (unique_id) WHERE cust_type = 'Cust1'
    UNION ALL SELECT 'transaction_cust2', unique_id
    FROM run_transactions ANTI JOIN run_cust2 USING (unique_id) WHERE cust_type = 'Cust2'
    UNION ALL SELECT 'transaction_product', product_id FROM run_transactions ANTI JOIN run_products USING (product_id)
    UNION ALL SELECT 'store_product', product_id FROM store_transactions ANTI JOIN store_products USING (product_id)
) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

DQ_SOURCE_FRESHNESS = f"""
WITH created AS (SELECT file, min(run_at) AS created_at FROM {RAW_IDS} GROUP BY file, id),
sources AS (
    SELECT 'run_' || file AS table_name, max(created_at) AS newest_created_at,
        (SELECT max(run_at) FROM {RAW_IDS}) AS checked_at
    FROM unnest(['transactions', 'cust1', 'cust2', 'products']) files(file) LEFT JOIN created USING (file) GROUP BY file
)
SELECT *, (epoch_us(checked_at) - epoch_us(newest_created_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM sources
"""

DQ_CUSTOMER_ID_EXCLUSIVE = """
SELECT unique_id, if(in_store, 'both', 'neither') AS problem, count(DISTINCT transaction_id) AS n_transactions
FROM (
    SELECT *, unique_id IN (SELECT unique_id FROM run_cust1) AS in_store,
        unique_id IN (SELECT unique_id FROM run_cust2) AS online
    FROM run_transactions WHERE unique_id IS NOT NULL
) WHERE in_store = online GROUP BY ALL
"""

DQ_CHECKPOINT_ID_RANGES = f"""
SELECT run_ts, file_name, agent_type, lower_id, max(unique_id) AS upper_id,
    greatest(upper_id - lower_id + 1, 0) AS expected_count,
    count(DISTINCT unique_id) FILTER (unique_id >= lower_id) AS found_count, expected_count = found_count AS matches
FROM (
    SELECT *, CASE agent_type WHEN 'Cust1' THEN 0 WHEN 'Cust2' THEN 5000 ELSE 10000 END::BIGINT AS lower_id
    FROM {VALID_RECORDS} WHERE file_name != 'metadata.json'
) GROUP BY run_ts, file_name, agent_type, lower_id
"""

DQ_PROBABILITY_SUMS = f"""
WITH maps AS (
    SELECT line_id, map_name, agent_type, unique_id,
        coalesce(json_extract(json_extract(record, map_name), '$.*'), []) AS entries
    FROM {VALID_RECORDS}
    JOIN (VALUES ('Cust1', 'product_category'), ('Cust2', 'product_line'), ('Cust2', 'quantity'), ('Cust2', 'date'))
        names(agent_type, map_name) USING (agent_type)
)
SELECT * EXCLUDE (entries), len(entries)::INT AS n_keys,
    coalesce(list_sum(list_transform(entries, lambda entry: try_cast(entry::VARCHAR AS DOUBLE))), 0) AS total
FROM maps WHERE abs(total - 1) > 1e-9
"""

_COLUMN_STATS = _column_stats_sql(
    ["shopper_purchases", "commerce_invoices", "catalog_listings"],
    f"""count(*) AS n_rows, count(*) - count(cell) AS n_nulls, count(DISTINCT cell) AS n_distinct,
    count({parse_date_prefix_sql("cell::VARCHAR")}) AS n_dates, typeof(min(cell)) = 'VARCHAR' AS is_text""",
)

PROFILE_COLUMNS = f"""
SELECT * EXCLUDE (n_dates, is_text), CASE
    WHEN column_name ILIKE '%id%' OR column_name ILIKE '%sku%' OR n_distinct = n_rows THEN 'id'
    WHEN is_text AND n_dates > 0.9 * n_rows THEN 'datetime'
    WHEN n_distinct <= 50 THEN 'categorical'
    WHEN is_text THEN 'text' ELSE 'numeric' END AS column_class
FROM ({_COLUMN_STATS})
"""

EXACT_DISTINCT_COUNTS = _column_stats_sql(
    ["run_transactions", "store_transactions"],
    "count(cell) AS n_values, count(DISTINCT cell) AS n_distinct",
)
