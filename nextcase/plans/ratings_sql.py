"""Reference SQL for the rating queries."""

from nextcase.plans.shared_sql import (
    HOME_ROWS,
    MARKET_RATINGS,
    MARKET_ROWS,
    clamp_bounds_cte,
)

SORTED_INTERACTIONS = f"""
WITH {HOME_ROWS}
SELECT row_number() OVER (ORDER BY store NULLS LAST, product NULLS LAST, raw_quantity NULLS LAST) - 1 AS row_no,
       store, product, raw_quantity AS quantity, raw_quantity AS rating
FROM sales
"""

THRESHOLD_REPLACE = f"""
WITH {MARKET_ROWS}
SELECT *, CASE WHEN raw_quantity <= 0 THEN 0 ELSE raw_quantity END AS quantity,
       CASE WHEN raw_quantity <= 1 THEN -1 ELSE raw_quantity END AS custom_quantity
FROM sales
"""

WINSORIZE_NONZERO = f"""
WITH {HOME_ROWS}, {clamp_bounds_cte("sales", "raw_quantity", "raw_quantity <> 0")}
SELECT store, product, raw_quantity,
       CASE WHEN raw_quantity <> 0 THEN greatest(lower_bound, least(raw_quantity, upper_bound))
            ELSE raw_quantity END AS quantity
FROM sales LEFT JOIN bounds USING (market)
"""

WINSORIZE_ALL = f"""
WITH {MARKET_ROWS}, {clamp_bounds_cte("sales", "raw_quantity", "raw_quantity IS NOT NULL")}
SELECT sales.*,
       CASE WHEN raw_quantity IS NOT NULL THEN greatest(lower_bound, least(raw_quantity, upper_bound)) END AS quantity
FROM sales LEFT JOIN bounds ON sales.market IS NOT DISTINCT FROM bounds.market
"""

RATING_BINARY = f"""
WITH {MARKET_ROWS}
SELECT *, (CASE WHEN raw_quantity > 0 THEN 1 ELSE 0 END)::DOUBLE AS rating,
       (CASE WHEN raw_quantity > 2 THEN 2 ELSE -2 END)::DOUBLE AS custom_rating
FROM sales
"""

RATING_LOG = f"""
WITH {HOME_ROWS}
SELECT store, product, raw_quantity, CASE WHEN raw_quantity > -1 THEN ln(raw_quantity + 1) END AS rating
FROM sales
"""

RATING_STORE_SHARE = f"""
WITH {MARKET_ROWS},
totals AS (SELECT market, store, coalesce(sum(raw_quantity), 0) AS store_total FROM sales GROUP BY market, store)
SELECT market, store, product, raw_quantity, CASE WHEN raw_quantity < 0 THEN 0 ELSE raw_quantity END AS quantity,
       store_total, quantity / nullif(store_total, 0) + 0.0 AS rating
FROM sales LEFT JOIN totals USING (market, store)
"""

TRAINING_RATINGS = f"WITH {MARKET_RATINGS} SELECT * FROM ratings"

MARKET_CLAMP_BOUNDS = f"""
WITH {MARKET_RATINGS}
SELECT market, count(*) FILTER (raw_quantity > 0) AS positives, lower_bound, upper_bound,
       count(*) FILTER (raw_quantity > 0 AND raw_quantity < lower_bound) AS raised,
       count(*) FILTER (raw_quantity > upper_bound) AS lowered,
       sum(greatest(raw_quantity, 0)) AS total_before, sum(quantity) AS total_after
FROM ratings LEFT JOIN bounds USING (market)
GROUP BY market, lower_bound, upper_bound
"""

TRANSFORMATION_HISTORY = f"""
WITH {HOME_ROWS}, {clamp_bounds_cte("sales", "raw_quantity", "raw_quantity > 0")},
stages AS (
    SELECT raw_quantity AS v0, greatest(v0, 0) AS v1,
           CASE WHEN v1 > 0 THEN greatest(lower_bound, least(v1, upper_bound)) ELSE 0 END AS v2,
           (v2 > 0)::DOUBLE AS v3, ln(1 + v2) AS v4
    FROM sales LEFT JOIN bounds USING (market) WHERE raw_quantity IS NOT NULL
),
steps (step_no, target, note, changed_rows, total) AS (
    SELECT 1, 'quantity', 'at or below 0 set to 0', count(*) FILTER (v1 <> v0), sum(v1) FROM stages
    UNION ALL
    SELECT 2, 'quantity', 'non-zero values clamped at tails 0.1 and 0.1', count(*) FILTER (v2 <> v1), sum(v2)
    FROM stages
    UNION ALL
    SELECT 3, 'rating', '1 above 0, else 0', count(*) FILTER (v3 <> v2), sum(v3) FROM stages
    UNION ALL
    SELECT 4, 'rating', 'ln(1 + quantity)', count(*) FILTER (v4 <> v3), sum(v4) FROM stages
)
SELECT step_no, target, 'l90_ty_qty' AS source_column, note, changed_rows, coalesce(total, 0) AS total FROM steps
"""
