"""DuckDB reference queries that compute the expected output of the segment plans from the input tables."""

from tillhouse.plans.catalog.sql import (
    MAIN_LEAF_PAIRS,
    edit_similarity_sql,
    folded,
    with_token_set_scores,
)
from tillhouse.plans.reports.sql import ORDERS
from tillhouse.plans.runs.sql import CUSTOMERS, PURCHASES, latest_per_key_sql

SEGMENT_SHARES = f"""
SELECT lower(cust_type) AS source_system, segment_id, count(*) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY cust_type) AS share
FROM {CUSTOMERS} GROUP BY cust_type, segment_id QUALIFY segment_id IS NOT NULL AND n_customers > 2
"""

_CUSTOMER_VALUES = f"""(
    SELECT lower(cust_type) AS source_system, segment_id, attribute, value FROM {CUSTOMERS}
    UNPIVOT (value FOR attribute IN (
        gender, city_category, stay_in_current_city_years, marital_status, branch, city, customer_type, payment_method))
)"""

SEGMENT_VALUE_FREQUENCIES = f"""
SELECT source_system, s.segment_id, attribute, value, count(*) FILTER (v.segment_id = s.segment_id) AS n_customers,
    count(*) FILTER (v.segment_id = s.segment_id) / any_value(s.n_customers) AS probability
FROM ({SEGMENT_SHARES}) s JOIN {_CUSTOMER_VALUES} v USING (source_system) GROUP BY ALL
"""

COMPARE_REAL_SYNTHETIC = f"""
WITH cells AS (
    SELECT source_system, attribute, value, false AS is_real FROM {_CUSTOMER_VALUES}
    UNION ALL SELECT 'cust1', attribute, value, true FROM (SELECT COLUMNS(*)::VARCHAR FROM shopper_purchases)
        UNPIVOT (value FOR attribute IN (gender, city_category, stay_in_current_city_years, marital_status))
    UNION ALL SELECT 'cust2', attribute, value, true FROM commerce_invoices
        UNPIVOT (value FOR attribute IN (branch, city, customer_type, gender, payment_method))
),
weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY source_system, attribute, is_real) AS weight FROM cells),
shares AS (
    SELECT source_system, attribute, value, fsum(if(is_real, weight, 0)) AS real_share,
        fsum(if(is_real, 0, weight)) AS synthetic_share, abs(real_share - synthetic_share) AS abs_diff
    FROM weighted GROUP BY source_system, attribute, value
)
SELECT *, sum(abs_diff) OVER (PARTITION BY source_system, attribute) / 2 AS total_variation FROM shares
"""


def _redistribute_sql(scored_pairs: str) -> str:
    """Build the branch preference query from a subquery that adds ``score`` and ``likeness`` to ``pairs``.

    ``pairs`` holds every combination of product line and category name.
    """
    return f"""
WITH tree AS {MAIN_LEAF_PAIRS},
lines AS (
    SELECT branch, product_line, count(*) / sum(count(*)) OVER (PARTITION BY branch) AS share
    FROM commerce_invoices WHERE branch IS NOT NULL AND product_line IS NOT NULL GROUP BY branch, product_line
),
names AS (SELECT true AS is_main, main_category AS name FROM tree UNION SELECT false, leaf FROM tree),
pairs AS (FROM lines, names),
winners AS (
    FROM {scored_pairs}
    QUALIFY row_number() OVER (PARTITION BY branch, product_line ORDER BY score DESC, is_main, likeness DESC, name) = 1
),
reached AS (
    SELECT DISTINCT branch, product_line, share, leaf FROM winners JOIN tree ON name = if(is_main, main_category, leaf)
),
weights AS (
    SELECT branch, leaf, share / count(*) OVER (PARTITION BY branch, product_line) AS weight FROM reached
    QUALIFY row_number() OVER (PARTITION BY branch, leaf ORDER BY product_line DESC) = 1
)
SELECT branch, leaf, coalesce(weight, 0.01) / sum(coalesce(weight, 0.01)) OVER (PARTITION BY branch) AS probability
FROM (SELECT DISTINCT branch, leaf FROM lines, tree) LEFT JOIN weights USING (branch, leaf)
"""


_EDIT_SCORES = f"""(
    SELECT *, {edit_similarity_sql("a", "b")} AS score, score AS likeness
    FROM (SELECT *, {folded("product_line")} AS a, {folded("name")} AS b FROM pairs)
)"""
PREFERENCE_REDISTRIBUTE = _redistribute_sql(_EDIT_SCORES)
TOKEN_PREFERENCE_REDISTRIBUTE = _redistribute_sql(
    with_token_set_scores("pairs", "product_line", "name")
)

EXACT_ORDER_VALUE_DENSITY = f"""
WITH sample AS (FROM {ORDERS} WHERE segment_id IS NOT NULL AND amount IS NOT NULL),
grid AS (
    SELECT cust_type, segment_id, unnest(range(200))::INT AS grid_index, min(amount) AS low, max(amount) AS high,
        count(*) AS n_values, count(*) ** -0.2 * stddev_samp(amount) AS bandwidth
    FROM sample GROUP BY cust_type, segment_id HAVING count(*) > 2 AND low < high
),
points AS (SELECT *, low + (high - low) * grid_index / 199 AS x FROM grid)
SELECT cust_type, segment_id, grid_index, x, n_values, bandwidth,
    avg(exp(-pow((x - amount) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM points JOIN sample USING (cust_type, segment_id) GROUP BY ALL
"""

EXACT_SILHOUETTES = f"""
WITH points AS (
    SELECT unique_id, segment_id, coalesce(age / nullif(stddev_pop(age) OVER (), 0), 0) AS x,
        coalesce(visit_prob / nullif(stddev_pop(visit_prob) OVER (), 0), 0) AS y
    FROM {latest_per_key_sql("run_cust1", "unique_id")} WHERE segment_id + age + visit_prob IS NOT NULL
),
distances AS (
    SELECT p.unique_id, p.segment_id = q.segment_id AS own, avg(sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2))) AS mean
    FROM points p JOIN points q ON p.unique_id != q.unique_id GROUP BY p.unique_id, p.segment_id, q.segment_id
),
scores AS (
    SELECT segment_id, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM points LEFT JOIN distances USING (unique_id) GROUP BY unique_id, segment_id
)
SELECT segment_id, count(*) AS n_customers, avg(score) AS mean_silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment_id
"""

BUDGET_HISTORIES = f"""
SELECT cust_type, unique_id, count(*) AS n_purchases, avg(amount) AS mean_value,
    count(*) ** -0.2 * stddev_samp(amount) AS bandwidth, list(amount) AS history
FROM {PURCHASES}
WHERE cust_type IN ('Cust1', 'Cust2') AND unique_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT category) >= 5
"""
