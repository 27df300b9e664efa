"""Reference SQL for the queries that evaluate saved models."""

from nextcase.plans.shared_sql import (
    GRID,
    DELIVERY_LINES,
    MARKET_CELLS,
    MARKET_RATINGS,
    OFFERS,
    SCORES,
    TRIAL_ERRORS,
)

RMSE_OBSERVED_CELLS = f"""
WITH {MARKET_RATINGS}, {SCORES}
SELECT market, store, count(*) AS cells, sqrt(avg(pow(coalesce(score, 0) - rating, 2))) AS rmse
FROM ratings LEFT JOIN scores USING (market, store, product)
GROUP BY market, store
"""

RMSE_FULL_GRID = f"""
WITH {MARKET_RATINGS}, {GRID}, {SCORES}
SELECT market, count(*) AS grid_size, sqrt(avg(pow(coalesce(score, 0) - rating, 2))) AS rmse,
       sqrt(avg(pow(rating, 2))) AS zero_rmse
FROM grid LEFT JOIN scores USING (market, store, product)
GROUP BY market
"""

SAVED_SEARCH_ERRORS = f"""
WITH {TRIAL_ERRORS}
SELECT param_id, repeat_no, rmse, list_reduce(list(rmse) OVER so_far, lambda a, b: (a + b) / 2) AS rmse_ave,
       avg(rmse) OVER so_far AS rmse_mean, param_id = (SELECT param_id FROM winner) AS is_best
FROM errors
WINDOW so_far AS (PARTITION BY param_id ORDER BY repeat_no)
"""

MODEL_COVERAGE = f"""
WITH {MARKET_CELLS},
in_use AS (
    SELECT market, 'store' AS axis, store AS code, true AS used FROM cells
    UNION
    SELECT market, 'product', product, true FROM cells
),
held AS (
    SELECT market, axis, code, list_min(features) = 0 AND list_max(features) = 0 AS zero
    FROM (
        SELECT mkt_cd AS market, 'store' AS axis, tdlinx_store_cd AS code, features FROM store_factors
        UNION ALL
        SELECT mkt_cd, 'product', master_pkg_sku_cd, features FROM product_factors
    )
)
SELECT market, axis, count(*) FILTER (used AND NOT zero) AS covered, count(*) FILTER (used AND zero) AS zero_vector,
       count(*) FILTER (zero IS NULL) AS missing, count(*) FILTER (used IS NULL) AS outdated
FROM in_use FULL JOIN held USING (market, axis, code)
GROUP BY market, axis
"""

OFFER_UPTAKE = f"""
WITH {OFFERS}, {DELIVERY_LINES}
SELECT market, rank, count(*) AS offers, count(delivered.taken) AS taken, count(delivered.taken) / count(*) AS uptake
FROM offers
SEMI JOIN (SELECT mkt_cd AS market, tdlinx_store_cd AS store FROM depletion_lines) USING (market, store)
LEFT JOIN delivered USING (market, store, product)
GROUP BY market, rank
"""

LATER_PURCHASE_RANKS = f"""
WITH {MARKET_CELLS}, {SCORES}, {DELIVERY_LINES},
candidates AS (
    SELECT market, store, product,
           (rank() OVER (PARTITION BY market, store ORDER BY score DESC) - 1
            + (count(*) OVER (PARTITION BY market, store, score) - 1) / 2)
           / count(*) OVER (PARTITION BY market, store) AS percentile
    FROM scores LEFT JOIN cells USING (market, store, product)
    WHERE coalesce(cell, 0) <= 0
)
SELECT market, count(DISTINCT store) AS stores, count(*) AS adoptions, avg(percentile) AS mean_percentile
FROM candidates JOIN delivered USING (market, store, product)
GROUP BY market
"""
