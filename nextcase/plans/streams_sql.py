"""Reference SQL for the streaming jobs' output tables after the entire feed has been processed."""

from nextcase.plans.shared_sql import (
    DESCRIPTIONS,
    DELIVERY_LINES,
    MARKET_CELLS,
    OFFERS,
    EXTRACT_RECORDS,
    REQUESTS,
    SCORES,
)

ROLLING_TOTALS = f"""
WITH {DELIVERY_LINES},
spread AS (
    SELECT *, floor((delivered_at::DATE - DATE '1970-01-01') / 30)::INT - unnest([0, 1, 2]) AS window_no
    FROM lines WHERE delivered_at IS NOT NULL
)
SELECT DATE '1970-01-01' + 30 * window_no AS window_start, market, store, product,
       count(*) AS line_count, coalesce(sum(qty), 0) AS quantity
FROM spread
GROUP BY window_no, market, store, product
"""

STORE_RATINGS = f"""
WITH {DELIVERY_LINES},
sums AS (SELECT market, store, product, coalesce(sum(qty), 0) AS raw_quantity FROM lines GROUP BY ALL)
SELECT *, (raw_quantity > 0)::DOUBLE AS binary_rating, ln(1 + greatest(raw_quantity, 0)) AS log_rating,
       greatest(raw_quantity, 0) / nullif(sum(raw_quantity) OVER (PARTITION BY market, store), 0) + 0.0 AS share_rating
FROM sums
"""

LATEST_RESTATEMENTS = f"WITH {EXTRACT_RECORDS} SELECT * FROM winners"

NEW_PLACEMENTS = f"""
WITH {MARKET_CELLS}, {SCORES}, {DELIVERY_LINES}
SELECT market, store, product, line_id, delivered_at::DATE AS placed_on, qty, score AS prediction
FROM lines LEFT JOIN cells USING (market, store, product) LEFT JOIN scores USING (market, store, product)
WHERE delivered_at IS NOT NULL AND qty > 0 AND coalesce(cell, 0) <= 0
QUALIFY row_number() OVER (PARTITION BY market, store, product ORDER BY delivered_at, line_id) = 1
"""

REQUEST_ANSWERS = f"""
WITH {OFFERS}, {REQUESTS}, {DESCRIPTIONS},
lists AS (
    SELECT request_id, list(prediction ORDER BY rank) AS s, list(product ORDER BY rank) AS p,
           list(description ORDER BY rank) AS d
    FROM requests JOIN ranked USING (market, store) LEFT JOIN names USING (product)
    WHERE rank <= top_n
    GROUP BY request_id
)
SELECT request_id, EXISTS (SELECT 1 FROM store_factors WHERE mkt_cd = market AND tdlinx_store_cd = store) AS known,
       coalesce(s, []) AS scores, coalesce(p, []) AS products, coalesce(d, []) AS descriptions
FROM requests LEFT JOIN lists USING (request_id)
"""
