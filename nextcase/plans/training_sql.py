"""Reference SQL for the hyperparameter search queries that require no model fitting."""

from nextcase.plans.shared_sql import DESCRIPTIONS, MARKET_CELLS, TRIAL_ERRORS

SEARCH_WORK_LIST = f"""
WITH {MARKET_CELLS},
markets AS (
    SELECT market, count(*) AS n FROM cells WHERE cell > 0 AND market IN ('AL', 'AK', 'IL') GROUP BY market
),
repeats AS (SELECT *, unnest(range(30))::INT AS repeat_no FROM markets),
fits AS (SELECT *, unnest(range(24))::INT AS param_id FROM repeats)
SELECT market, repeat_no, param_id,
       [1, 10, 100][param_id // 8 + 1]::DOUBLE AS alpha,
       [10, 20, 40, 80][param_id // 2 % 4 + 1] AS factors,
       [0.001, 0.1][param_id % 2 + 1]::DOUBLE AS regularization,
       n - (3 * n + 9) // 10 AS train_cells, (3 * n + 9) // 10 AS held_out
FROM fits
"""

PUBLISH_BEST_SAVED_CANDIDATE = f"""
WITH {TRIAL_ERRORS}, {DESCRIPTIONS}
SELECT store AS tdlinx_store_cd, product AS master_pkg_sku_cd, coalesce(blend, 0) AS prediction,
       description AS master_sku_dsc
FROM grid
LEFT JOIN (SELECT * FROM blends SEMI JOIN winner USING (param_id)) USING (store, product)
LEFT JOIN descriptions USING (product)
"""
