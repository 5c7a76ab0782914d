"""DuckDB reference queries for the nearest-neighbour search, using brute-force pairwise distances on the inputs."""

KNN_DISTANCE = """
WITH points AS (
    SELECT DISTINCT invoice_id, unit_price AS x, total AS y, rating AS z FROM commerce_invoices
    WHERE x + y + z IS NOT NULL
),
distances AS (
    SELECT p.invoice_id, min(sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2)), 5)[5] AS knn_distance
    FROM points p, points q GROUP BY p.invoice_id
)
SELECT *, row_number() OVER (ORDER BY knn_distance, invoice_id) AS curve_position
FROM distances WHERE knn_distance IS NOT NULL
"""

EXACT_DENSITY_RADIUS = f"""
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
distances AS (
    SELECT 'invoices' AS points, knn_distance AS radius FROM ({KNN_DISTANCE})
    UNION ALL
    SELECT 'embeddings', min(list_distance(p.vector, q.vector), 5)[5]
    FROM vectors p JOIN vectors q ON len(p.vector) = len(q.vector) GROUP BY p.vec_id
),
curves AS (
    SELECT *, row_number() OVER (curve ORDER BY radius) AS n_core, count(*) OVER curve AS n_points,
        min(radius) OVER curve AS low, max(radius) OVER curve AS high,
        (n_core - 1) * (high - low) - (radius - low) * (n_points - 1) AS sag
    FROM distances WHERE radius IS NOT NULL WINDOW curve AS (PARTITION BY points)
)
SELECT points, 5 AS min_points, radius, n_core, n_points FROM curves
QUALIFY row_number() OVER (PARTITION BY points ORDER BY sag DESC, n_core DESC) = 1
"""
