"""Reference SQL for the matrix queries."""

from nextcase.plans.shared_sql import (
    GRID,
    HOME_RATINGS,
    MARKET_CELLS,
    MARKET_RATINGS,
    MARKET_ROWS,
    REQUESTS,
)

_DICTIONARIES = """
stores AS (
    SELECT market, store, row_number() OVER (PARTITION BY market ORDER BY store) - 1 AS store_idx,
           count(*) OVER (PARTITION BY market) AS n_stores
    FROM (SELECT DISTINCT market, store FROM cells)
),
products AS (
    SELECT market, product, row_number() OVER (PARTITION BY market ORDER BY product) - 1 AS product_idx,
           count(*) OVER (PARTITION BY market) AS n_products
    FROM (SELECT DISTINCT market, product FROM cells)
)"""

KEY_DICTIONARIES = f"""
WITH {MARKET_CELLS}, {_DICTIONARIES}
SELECT market, 'store' AS axis, store AS code, store_idx AS idx FROM stores
UNION ALL
SELECT market, 'product', product, product_idx FROM products
"""

SPARSE_RATING_MATRIX = f"""
WITH {HOME_RATINGS}, {_DICTIONARIES}
SELECT store_idx, product_idx, rating, n_stores, n_products
FROM ratings JOIN stores USING (market, store) JOIN products USING (market, product)
WHERE rating <> 0
"""

DECODED_RATING_MATRIX = f"""
WITH {MARKET_CELLS}, {_DICTIONARIES}
SELECT market, store_idx, product_idx, store, product, cell AS rating
FROM cells JOIN stores USING (market, store) JOIN products USING (market, product)
WHERE cell <> 0
"""

RATING_SHEET_ROUND_TRIP = (
    f"WITH {HOME_RATINGS}, {GRID} SELECT store, product, rating FROM grid"
)

CONFIDENCE_MATRIX = f"""
WITH {MARKET_RATINGS}, {_DICTIONARIES}
SELECT market, product_idx AS row_idx, store_idx AS col_idx, 100 * rating AS confidence
FROM ratings JOIN stores USING (market, store) JOIN products USING (market, product)
WHERE rating > 0
"""

STORE_INDEX_LOOKUP = f"""
WITH {MARKET_CELLS}, {_DICTIONARIES}, {REQUESTS}
SELECT request_id, market, store, store_idx, store_idx IS NOT NULL AS known
FROM requests LEFT JOIN stores USING (market, store)
"""

MATRIX_PROFILE = f"""
WITH {MARKET_CELLS},
counted AS (SELECT *, count(*) FILTER (cell > 0) OVER (PARTITION BY market, store) AS width FROM cells)
SELECT market, count(DISTINCT store) AS stores, count(DISTINCT product) AS products, count(*) AS cells,
       count(*) FILTER (cell > 0) AS positives, positives / (stores * products) AS density,
       stores - count(DISTINCT store) FILTER (cell > 0) AS idle_stores,
       products - count(DISTINCT product) FILTER (cell > 0) AS idle_products,
       max(width) AS widest_store
FROM counted
GROUP BY market
"""

REPEATED_PAIR_REPORT = f"""
WITH {MARKET_ROWS}
SELECT market, store, product, count(*) AS row_count, count(DISTINCT raw_quantity) AS distinct_quantities,
       min(raw_quantity) AS smallest, max(raw_quantity) AS largest, coalesce(sum(raw_quantity), 0) AS total
FROM sales
WHERE market IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
GROUP BY market, store, product
HAVING count(*) > 1
"""
