"""Reference SQL for the scoring and offer queries."""

from nextcase.plans.shared_sql import (
    DESCRIPTIONS,
    HOME_CELLS,
    DELIVERY_LINES,
    MARKET_CELLS,
    MARKET_RATINGS,
    OFFERS,
    REQUESTS,
    SCORES,
    TRIAL_SCORES,
    round_to_hundredths,
)

_ACTUAL_VS_PREDICTED = f"""{MARKET_RATINGS}, {SCORES}, {REQUESTS}, {DESCRIPTIONS},
side_by_side AS (
    SELECT market, store, product, description,
           {round_to_hundredths("coalesce(rating, 0)")} AS actual, {round_to_hundredths("score")} AS predict
    FROM scores
    SEMI JOIN requests USING (market, store)
    LEFT JOIN ratings USING (market, store, product)
    LEFT JOIN names USING (product)
)"""

SCORE_ALL_PAIRS = (
    f"WITH {SCORES} SELECT market, store, product, score AS prediction FROM scores"
)

APPEND_MARKET_SCORES = f"""
WITH {SCORES}, {DESCRIPTIONS}
SELECT market AS mkt_cd, store AS tdlinx_store_cd, product AS master_pkg_sku_cd,
       score AS prediction, description AS master_sku_dsc
FROM scores LEFT JOIN descriptions USING (product)
WHERE market IN ('AL', 'AK', 'IL')
"""

TOP_NEW_PRODUCTS = f"""
WITH {OFFERS}, {DESCRIPTIONS}
SELECT market, store, rank, product, description, prediction FROM offers LEFT JOIN names USING (product)
"""

STORE_REQUEST_OFFERS = f"""
WITH {_ACTUAL_VS_PREDICTED}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY predict DESC, product)::INT AS rank,
       market, store, product, description, predict AS prediction
FROM requests JOIN side_by_side USING (market, store)
WHERE actual = 0
QUALIFY rank <= top_n
"""

STORE_COMPARISON_REPORT = f"""
WITH {_ACTUAL_VS_PREDICTED}
SELECT *, row_number() OVER (PARTITION BY market, store ORDER BY predict DESC, product)::INT AS rank
FROM side_by_side
"""

BLENDED_MODEL_OFFERS = f"""
WITH {HOME_CELLS}, {TRIAL_SCORES},
open_scores AS (
    SELECT param_id, store, product, {round_to_hundredths("coalesce(blend, 0)")} AS prediction
    FROM (SELECT DISTINCT param_id, tdlinx_store_cd AS store FROM trial_store_factors)
    JOIN (SELECT DISTINCT param_id, master_pkg_sku_cd AS product FROM trial_product_factors) USING (param_id)
    LEFT JOIN blends USING (param_id, store, product)
    LEFT JOIN cells USING (store, product)
    WHERE {round_to_hundredths("coalesce(cell, 0)")} = 0
)
SELECT param_id, store,
       row_number() OVER (PARTITION BY param_id, store ORDER BY prediction DESC, product)::INT AS rank,
       product, prediction
FROM open_scores
QUALIFY rank <= 5
"""

TOP_STORES_PER_PRODUCT = f"""
WITH {OFFERS}
SELECT market, product, row_number() OVER (PARTITION BY market, product ORDER BY prediction DESC, store)::INT AS rank,
       store, prediction, count(*) OVER (PARTITION BY market, product) AS prospects
FROM open_scores
QUALIFY rank <= 20
"""

OFFER_REACH = f"""
WITH {OFFERS},
bought AS (SELECT market, product, count(*) AS stores FROM cells WHERE {round_to_hundredths("cell")} > 0 GROUP BY ALL)
SELECT market, product, coalesce(max(stores), 0) AS buyers, count(rank) AS offered,
       count(*) FILTER (rank = 1) AS offered_first, avg(prediction) AS mean_prediction
FROM (SELECT mkt_cd AS market, master_pkg_sku_cd AS product FROM product_factors)
LEFT JOIN bought USING (market, product)
LEFT JOIN offers USING (market, product)
GROUP BY market, product
"""

OFFER_TABLE_REFRESH = f"""
WITH {OFFERS}, {DELIVERY_LINES},
refreshed AS (
    SELECT *, row_number() OVER (PARTITION BY market, store ORDER BY rank)::INT AS new_rank
    FROM ranked ANTI JOIN delivered USING (market, store, product)
)
SELECT market, store, new_rank AS rank, product, prediction,
       CASE WHEN refreshed.rank <= 5 THEN refreshed.rank END AS previous_rank
FROM refreshed WHERE new_rank <= 5
"""

COLD_START_OFFERS = f"""
WITH {MARKET_CELLS},
bought AS (SELECT market, store, product FROM cells WHERE cell > 0),
scored AS (
    SELECT mkt_cd AS market, tdlinx_store_cd AS store FROM store_factors
    WHERE list_min(features) <> 0 OR list_max(features) <> 0
)
SELECT market, store, row_number() OVER (PARTITION BY market, store ORDER BY buyers DESC, product)::INT AS rank,
       product, buyers
FROM (SELECT DISTINCT market, store FROM cells ANTI JOIN scored USING (market, store))
JOIN (SELECT market, product, count(*) AS buyers FROM bought GROUP BY market, product) USING (market)
ANTI JOIN bought USING (market, store, product)
QUALIFY rank <= 5
"""

SIMILAR_PRODUCTS = f"""
WITH {DESCRIPTIONS},
vectors AS (
    SELECT mkt_cd AS market, master_pkg_sku_cd AS code, features::DOUBLE[] AS v FROM product_factors
    WHERE list_min(features) <> 0 OR list_max(features) <> 0
),
pairs AS (
    SELECT market, a.code AS product, b.code AS neighbor,
           round(list_cosine_similarity(a.v, b.v), 9) + 0.0 AS similarity
    FROM vectors a JOIN vectors b USING (market) WHERE a.code <> b.code
)
SELECT market, pairs.product,
       row_number() OVER (PARTITION BY market, pairs.product ORDER BY similarity DESC, neighbor)::INT AS rank,
       neighbor, description AS neighbor_description, similarity
FROM pairs LEFT JOIN names ON names.product = neighbor
QUALIFY rank <= 10
"""
