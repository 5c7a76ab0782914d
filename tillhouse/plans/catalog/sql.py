"""DuckDB reference queries for the catalog jobs. String matching compares all pairs by brute force."""

from tillhouse.plans.runs.sql import PRODUCTS


def folded(text: str) -> str:
    """Return SQL that lowercases a label, replaces punctuation with spaces and trims the result."""
    return rf"trim(regexp_replace(lower({text}), '[^\p{{L}}\p{{N}}]', ' ', 'g'), ' ')"


def _edit_distance_sql(a: str, b: str) -> str:
    # DuckDB's levenshtein counts bytes, so first map each distinct character of the pair to a single-byte character.
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    translated = f"levenshtein(translate({a}, {alphabet}, {ascii_chars}), translate({b}, {alphabet}, {ascii_chars}))"
    return f"if(strlen({a} || {b}) = length({a} || {b}), levenshtein({a}, {b}), {translated})"


def edit_similarity_sql(a: str, b: str) -> str:
    """Return SQL for ``1 - edit distance / longer length``, or 0 if both strings are empty."""
    return f"coalesce(1 - {_edit_distance_sql(a, b)} / nullif(greatest(length({a}), length({b})), 0), 0)"


def _with_partial_scores(pairs: str) -> str:
    """Return SQL for the distinct rows of ``pairs`` with the ``partial`` similarity of columns ``a`` and ``b``."""
    return f"""(
    WITH sized AS (
        SELECT *, if(length(a) <= length(b), a, b) AS short, if(length(a) <= length(b), b, a) AS long FROM {pairs}
    ),
    starts AS (SELECT *, unnest(range(1, length(long) - length(short) + 2)) AS start FROM sized),
    stretches AS (SELECT * EXCLUDE (start, long), substr(long, start, length(short)) AS stretch FROM starts),
    closest AS (
        SELECT * EXCLUDE (stretch), min({_edit_distance_sql("short", "stretch")}) AS edits FROM stretches GROUP BY ALL
    )
    SELECT *, if(short = '', 0, floor(100 * (length(short) - edits) / length(short) + 0.5))::INT AS partial FROM closest
)"""


def parse_decimal_sql(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '-?\d+(\.\d+)?') THEN {text}::DOUBLE END"
    )


KEYWORD_CATEGORIZE = rf"""
WITH names AS (SELECT product_id, trim(lower(product_name), ' ') AS name FROM store_products),
packaged AS (
    SELECT *, list_filter(['cup', 'container', 'bag', 'towel'], lambda word: contains(name, word))[1] AS packaging
    FROM names
),
texts AS (
    SELECT product_id,
        CASE WHEN contains(name, '-') THEN trim(split_part(name, '-', 1), ' ') WHEN packaging IS NOT NULL THEN name
            ELSE regexp_replace(name, '[^\p{{L}}\p{{N}}_]', ' ', 'g') END AS a,
        regexp_extract(a, '[^ ]+') AS first_word,
        if(contains(name, '-'), a, coalesce(packaging, first_word)) AS primary_word
    FROM packaged
),
pairs AS (
    SELECT DISTINCT a, keyword AS b FROM texts, category_keywords
    WHERE primary_word NOT IN (SELECT keyword FROM category_keywords)
),
best AS (
    SELECT product_id, main_category, sub_category,
        CASE WHEN keyword IN (primary_word, t.a) THEN 100 WHEN keyword = first_word THEN 90 ELSE partial END AS score
    FROM texts t JOIN category_keywords ON trim(t.a, ' ') != ''
    LEFT JOIN {_with_partial_scores("pairs")} s ON s.a = t.a AND s.b = keyword
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY keyword = primary_word DESC, score DESC, keyword_rank) = 1
)
SELECT product_id, unnest(CASE
    WHEN score >= 60 THEN struct_pack(main_category, sub_category, confidence := score)
    WHEN a IS NULL THEN ('Invalid', 'Invalid', 0)
    WHEN regexp_matches(a, 'container|bag|glove|cleaner') THEN ('Non-Food Items', 'Supplies', 90)
    WHEN contains(a, 'cup') THEN ('Non-Food Items', 'Food Service', 85)
    ELSE ('Uncategorized', 'Low Confidence', 30) END)
FROM texts LEFT JOIN best USING (product_id)
"""

CATEGORIZED_SALES = f"""(
    SELECT * FROM store_transactions LEFT JOIN store_products USING (product_id)
    LEFT JOIN ({KEYWORD_CATEGORIZE}) USING (product_id)
)"""

PREPARE_STORE_TRANSACTIONS = f"""
SELECT sales_id, unit_price, quantity, main_category AS product_category, product_name,
    quantity * unit_price AS revenue, quantity * product_cost AS cost
FROM {CATEGORIZED_SALES}
"""

STORE_CATEGORY_REVENUE = f"""
SELECT main_category, sub_category, count(*) AS n_sales, count(DISTINCT product_id) AS n_products,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0) AS revenue,
    coalesce(sum(quantity * product_cost), 0) AS cost
FROM {CATEGORIZED_SALES} GROUP BY ALL
"""

_Z_SCORE = "if(min(mean) OVER () = max(mean) OVER (), 0, (mean - avg(mean) OVER ()) / stddev_pop(mean) OVER ())"

CATEGORY_CODE_MATCH = f"""
WITH code_means AS (
    SELECT product_category, avg(purchase) AS mean FROM shopper_purchases
    WHERE product_category IS NOT NULL GROUP BY ALL HAVING mean IS NOT NULL
),
category_means AS (
    SELECT main_category, avg(unit_price * quantity) AS mean FROM {CATEGORIZED_SALES}
    WHERE main_category IS NOT NULL GROUP BY ALL HAVING mean IS NOT NULL
),
nearest AS (
    SELECT *, abs(code_score - category_score) AS distance
    FROM (SELECT product_category, {_Z_SCORE} AS code_score FROM code_means),
        (SELECT main_category AS matched_category, {_Z_SCORE} AS category_score FROM category_means)
    QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY round(distance, 12), matched_category) = 1
)
SELECT *, sum(distance) OVER () AS total_distance FROM nearest
"""

STANDARDIZE_REVENUE = """
SELECT *, if(min(revenue) OVER own = max(revenue) OVER own, revenue * 0,
    (revenue - avg(revenue) OVER own) / stddev_pop(revenue) OVER own) AS scaled_revenue
FROM (
    SELECT 'shopper' AS source, row_id AS row_key, purchase * 0.011672908 AS revenue FROM shopper_purchases
    UNION ALL SELECT 'store', sales_id, unit_price * quantity FROM store_transactions
) WINDOW own AS (PARTITION BY source)
"""

PREPARE_SHOPPER_PURCHASES = f"""
SELECT p.* EXCLUDE (product_category, purchase), matched_category AS category_name,
    purchase * 0.011672908 AS purchase_usd
FROM shopper_purchases p LEFT JOIN ({CATEGORY_CODE_MATCH}) USING (product_category)
"""

INVOICE_CUSTOMER_ID = """if(branch || city || customer_type || gender || payment_method IS NULL, NULL,
    dense_rank() OVER (PARTITION BY branch || city || customer_type || gender || payment_method IS NULL
    ORDER BY branch, city, customer_type, gender, payment_method))"""

PREPARE_COMMERCE_INVOICES = f"""
SELECT * EXCLUDE (total) REPLACE ({parse_decimal_sql("quantity")} AS quantity, string_split(dtme, ' ')[1] AS dtme),
    {INVOICE_CUSTOMER_ID} AS customer_id
FROM commerce_invoices
"""

_QUOTED_STRING_PATTERN = """(?:"([^"]*)"|''([^'']*)'')"""
_RATING_ENTRY_PATTERN = rf"{_QUOTED_STRING_PATTERN}\s*:\s*(-?\d+(?:\.\d+)?)"

PREPARE_CATALOG_LISTINGS = rf"""
WITH parsed AS (
    SELECT *, regexp_extract(categories, '^\s*\[\s*{_QUOTED_STRING_PATTERN}(?:\s*,\s*{_QUOTED_STRING_PATTERN})*\s*\]\s*$') != '' AS is_list,
        if(regexp_full_match(rating_stars, '\s*\{{\s*{_RATING_ENTRY_PATTERN}(?:\s*,\s*{_RATING_ENTRY_PATTERN})*\s*\}}\s*'), rating_stars, '') AS votes
    FROM catalog_listings
),
counted AS (
    SELECT *, list_transform(regexp_extract_all(votes, '{_RATING_ENTRY_PATTERN}'), lambda vote: struct_pack(
        n := regexp_extract(vote, '{_RATING_ENTRY_PATTERN}', 3)::DOUBLE,
        stars := coalesce(list_position(
            ['one_star', 'two_stars', 'three_stars', 'four_stars', 'five_stars'], regexp_extract(vote,
                '{_QUOTED_STRING_PATTERN}')[2:-2]), 0)
    )) AS counts
    FROM parsed
)
SELECT sku, if(is_list, regexp_extract(categories, '{_QUOTED_STRING_PATTERN}')[2:-2], NULL) AS top_category, category_name,
    coalesce(try_cast(regexp_extract(discount, '(?s)^.(\d+(\.\d+)?)$', 1) AS DOUBLE), 0) AS discount,
    coalesce(final_price, 0) AS final_price,
    coalesce(list_sum(list_transform(counts, lambda c: c.n * c.stars))
        / nullif(list_sum(list_transform(counts, lambda c: c.n)), 0), 0) AS avg_rating
FROM counted
"""

LISTING_CATEGORY_SUMMARY = f"""
SELECT top_category, count(*) AS n_listings, count(DISTINCT sku) AS n_products,
    min(final_price) FILTER (final_price != 0) AS min_price, avg(final_price) FILTER (final_price != 0) AS avg_price,
    max(final_price) FILTER (final_price != 0) AS max_price, avg((discount > 0)::INT) AS discounted_share,
    avg(avg_rating) FILTER (avg_rating != 0) AS avg_rating
FROM ({PREPARE_CATALOG_LISTINGS}) GROUP BY top_category
"""

TAXONOMY_FLATTEN = """
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY parent_node_id ORDER BY sibling_order, node_id) AS position
    FROM category_nodes
),
tree AS (
    SELECT node_id, position::VARCHAR AS cat_id, '-' AS parent_id, 1 AS level, cat_name, cat_name AS path,
        [position] AS route
    FROM numbered WHERE parent_node_id IS NULL
    UNION ALL
    SELECT n.node_id, cat_id || '-' || position, cat_id, level + 1, n.cat_name, path || ' > ' || n.cat_name,
        list_append(route, position)
    FROM numbered n JOIN tree ON n.parent_node_id = tree.node_id
)
SELECT cat_id, parent_id, level, cat_name, path, row_number() OVER (ORDER BY route) AS tree_order FROM tree
"""

CATEGORY_SOURCE_MAPPING = f"""
SELECT cat_id, cat_name AS raw_category_label, CASE
    WHEN lower(cat_name) IN (SELECT lower(top_category) FROM ({PREPARE_CATALOG_LISTINGS})) THEN 'Product'
    WHEN lower(cat_name) IN (SELECT lower(product_line) FROM commerce_invoices) THEN 'Commerce'
    WHEN lower(cat_name) IN (SELECT lower(matched_category) FROM ({CATEGORY_CODE_MATCH})) THEN 'Customer'
    WHEN lower(cat_name) IN (SELECT lower(main_category) FROM {CATEGORIZED_SALES}) THEN 'Transaction'
    ELSE 'Surrogate' END AS source_table
FROM ({TAXONOMY_FLATTEN})
"""

FUZZY_LABEL_MATCH = f"""
WITH nodes AS (SELECT *, {folded("cat_name")} AS b FROM ({TAXONOMY_FLATTEN})),
labels AS (
    SELECT label, {folded("label")} AS a
    FROM (SELECT top_category AS label FROM ({PREPARE_CATALOG_LISTINGS})
        UNION SELECT product_line FROM commerce_invoices)
    WHERE label != ''
),
winners AS (
    SELECT label, cat_name, score FROM (SELECT *, {edit_similarity_sql("a", "b")} AS score FROM labels, nodes)
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY score DESC, tree_order) = 1
)
SELECT label, cat_name, cat_id, path AS category_path, score FROM winners JOIN nodes USING (cat_name)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY tree_order DESC) = 1
"""


# Queries over the harmonized rows omit values that depend on the randomly sampled listing quantities.
def _harmonized_rows_sql(matches: str) -> str:
    return f"""
WITH labelled AS (
    SELECT 'listing' AS source, sku::VARCHAR AS source_key, top_category AS label, final_price AS unit_price,
        NULL::DOUBLE AS quantity
    FROM ({PREPARE_CATALOG_LISTINGS})
    UNION ALL SELECT 'invoice', invoice_id, product_line, unit_price, {parse_decimal_sql("quantity")} FROM commerce_invoices
)
SELECT source, source_key, category_path, unit_price, quantity
FROM labelled LEFT JOIN ({matches}) USING (label)
UNION ALL
SELECT 'store', sales_id::VARCHAR, path, unit_price, quantity FROM {CATEGORIZED_SALES}
LEFT JOIN (SELECT cat_name, arg_max(path, tree_order) AS path
FROM ({TAXONOMY_FLATTEN}) GROUP BY ALL) ON cat_name = main_category
"""


def _category_prices_sql(harmonized: str) -> str:
    return f"""
WITH statistics AS (
    SELECT category_path, avg(unit_price) AS mean, stddev_samp(unit_price) AS deviation,
        count(*) FILTER (quantity IS NOT NULL OR source = 'listing') AS quantity_count
    FROM ({harmonized}) WHERE contains(category_path, '>') GROUP BY ALL
)
SELECT category_path, if(quantity_count = 1, avg(mean) OVER family, mean) AS avg_unit_price,
    if(quantity_count = 1, avg(mean / nullif(deviation, 0)) OVER family, deviation) AS std_price,
    quantity_count, quantity_count = 1 AS imputed
FROM statistics WINDOW family AS (PARTITION BY split_part(category_path, '>', 1))
"""


HARMONIZED_ROWS = _harmonized_rows_sql(FUZZY_LABEL_MATCH)
CATEGORY_PRICES = _category_prices_sql(HARMONIZED_ROWS)

PRICE_DISTRIBUTIONS = f"""
SELECT category_path, count(unit_price) AS price_count, if(price_count >= 5, 'kde', 'normal') AS price_dist_type,
    if(price_count >= 5, NULL, coalesce(nullif(avg(unit_price), 0), 1)) AS price_mean,
    if(price_count >= 5, NULL, greatest(stddev_pop(unit_price), 0.01)) AS price_std,
    if(price_count >= 5, greatest(price_count, 1) ** -0.2 * stddev_samp(unit_price), NULL) AS price_bandwidth,
    count(*) FILTER (quantity IS NOT NULL OR source = 'listing') AS quantity_count,
    if(quantity_count >= 5, 'kde', 'normal') AS quantity_dist_type
FROM ({HARMONIZED_ROWS}) WHERE category_path IS NOT NULL GROUP BY category_path
"""

MAIN_LEAF_PAIRS = """(
    SELECT DISTINCT lower(trim(split_part(category, '>', 1), ' ')) AS main_category,
        lower(trim(split_part(category, '>', -1), ' ')) AS leaf
    FROM run_products WHERE contains(category, '>')
)"""

MAIN_CATEGORY_LEAVES = f"""
SELECT main_category, list(leaf ORDER BY leaf) AS leaves, count(*)::INT AS n_leaves FROM {MAIN_LEAF_PAIRS} GROUP BY ALL
"""

CATEGORY_PRODUCT_CANDIDATES = f"""
WITH pairs AS (
    SELECT label, category, {folded("label")} AS a, {folded("category")} AS b
    FROM (SELECT DISTINCT category AS label FROM run_transactions), (SELECT DISTINCT category FROM run_products)
)
SELECT label, product_id, category, partial AS score
FROM {_with_partial_scores("pairs")} JOIN {PRODUCTS} USING (category) WHERE partial > 80
"""


def _token_set_sql(text: str) -> str:
    return rf"list_sort(list_distinct(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')))"


def _lcs_similarity_sql(text: str, short: str) -> str:
    """Return SQL for ``200 * longest common subsequence length / total length``.

    ``short`` must have at most 126 characters.
    """
    full_mask = f"((1::HUGEINT << length({short})) - 1)"
    match_bits = (
        f"[if(c = d, 1::HUGEINT << (i - 1), 0) FOR d, i IN string_split({short}, '')]"
    )
    unmatched_mask = f"""list_reduce([list_sum({match_bits}) FOR c IN string_split({text}, '')],
        lambda v, m: ((v + (v & m)) | (v - (v & m))) & {full_mask}, {full_mask})"""
    total_length = f"greatest(length({text}) + length({short}), 1)"
    return f"(400 * (length({short}) - bit_count({unmatched_mask})) + {total_length}) // (2 * {total_length})"


TOKEN_LABEL_MATCH = f"""
WITH labels AS (
    SELECT source, label, count(*) AS n_rows, {_token_set_sql("label")} AS ours
    FROM (
        SELECT 'listing' AS source, top_category AS label FROM ({PREPARE_CATALOG_LISTINGS})
        UNION ALL SELECT 'invoice', product_line FROM commerce_invoices
        UNION ALL SELECT 'transaction', category FROM run_transactions
        UNION ALL SELECT 'product', product_name FROM store_products
    )
    WHERE label != '' GROUP BY source, label
),
targets AS (
    SELECT *, {_token_set_sql("target")} AS theirs
    FROM (
        SELECT true AS for_products, keyword AS target, main_category AS category, keyword_rank AS place
        FROM category_keywords
        UNION ALL
        SELECT false, cat_name, arg_max(path, tree_order), min(tree_order) FROM ({TAXONOMY_FLATTEN}) GROUP BY cat_name
    )
),
pairs AS (
    SELECT *, list_sort(list_intersect(ours, theirs)) AS shared
    FROM labels JOIN targets ON for_products = (source = 'product')
),
texts AS MATERIALIZED (
    SELECT *, coalesce(array_to_string(shared, ' '), '') AS core,
        coalesce(array_to_string(shared || [w FOR w IN ours IF w NOT IN shared], ' '), '') AS a,
        coalesce(array_to_string(shared || [w FOR w IN theirs IF w NOT IN shared], ' '), '') AS b
    FROM pairs
),
scored AS (
    SELECT *, {_lcs_similarity_sql("a", "b")} AS likeness,
        greatest(likeness, {_lcs_similarity_sql("a", "core")}, {_lcs_similarity_sql("b", "core")}) AS score
    FROM texts
)
SELECT source, label, n_rows, target, score::INT AS score, category FROM scored
QUALIFY row_number() OVER (PARTITION BY source, label ORDER BY score DESC, likeness DESC, place) = 1
"""

_TOKEN_PATHS = f"""
SELECT DISTINCT label, category AS category_path FROM ({TOKEN_LABEL_MATCH}) WHERE source IN ('listing', 'invoice')
"""
TOKEN_CATEGORY_PRICES = _category_prices_sql(_harmonized_rows_sql(_TOKEN_PATHS))


def with_token_set_scores(pairs: str, label_col: str, target_col: str) -> str:
    """Return SQL that adds the token-set ``score`` and ``likeness`` of two string columns to ``pairs``.

    The strings may be of any length.
    """

    def similarity_sql(lcs_length: str, total_length: str) -> str:
        return f"((400 * {lcs_length} + {total_length}) // greatest(2 * ({total_length}), 1))::INT"

    # ends[k + 1] is the earliest position in b at which a common subsequence of length k can end.
    next_ends = "[least(ends[k + 1], place + nullif(instr(b[place + 1:], chr(c[1])), 0))::INT FOR place, k IN ends]"
    ends = f"""list_reduce([[unicode(c)] FOR c IN string_split(a, '') IF c != ''],
        lambda ends, c: [0] || [e FOR e IN {next_ends} IF e IS NOT NULL], [0])"""
    return f"""(
    WITH worded AS MATERIALIZED (SELECT *, {_token_set_sql(label_col)} AS ours, {_token_set_sql(target_col)} AS theirs FROM {pairs}),
    texts AS MATERIALIZED (
        SELECT *, coalesce(length(array_to_string(shared, ' ')), 0) AS core,
            coalesce(array_to_string(shared || [w FOR w IN ours IF w NOT IN shared], ' '), '') AS a,
            coalesce(array_to_string(shared || [w FOR w IN theirs IF w NOT IN shared], ' '), '') AS b
        FROM (SELECT *, list_sort(list_intersect(ours, theirs)) AS shared FROM worded)
    ),
    compared AS MATERIALIZED (SELECT *, len({ends}) - 1 AS common FROM texts)
    SELECT *, {similarity_sql("common", "length(a) + length(b)")} AS likeness,
        greatest(likeness, {similarity_sql("core", "core + least(length(a), length(b))")}) AS score
    FROM compared
)"""


TOKEN_PRODUCT_CANDIDATES = f"""
WITH pairs AS (
    FROM (SELECT DISTINCT category AS label FROM run_transactions), (SELECT DISTINCT category FROM run_products)
)
SELECT label, product_id, category, score
FROM {with_token_set_scores("pairs", "label", "category")} JOIN {PRODUCTS} USING (category) WHERE score > 80
"""
