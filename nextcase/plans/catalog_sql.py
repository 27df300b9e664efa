"""Reference SQL for the catalog queries."""

from nextcase.plans.shared_sql import DESCRIPTIONS, HOME_ROWS, MARKET_ROWS

STOCKED_CODES = """
SELECT 'product' AS kind, master_sku_cd AS code FROM product_info WHERE stock_type_cd IN ('S', 'D')
UNION
SELECT 'package', master_pkg_cd FROM product_info WHERE stock_type_cd IN ('S', 'D')
"""

DESCRIBED_SALES = f"""
WITH {HOME_ROWS}, {DESCRIPTIONS}
SELECT store, product, raw_quantity AS quantity, description FROM sales LEFT JOIN descriptions USING (product)
"""

CATALOG_COVERAGE = f"""
WITH {MARKET_ROWS}, {DESCRIPTIONS},
sold AS (
    SELECT product, count(DISTINCT store) AS stores, coalesce(sum(raw_quantity), 0) AS quantity
    FROM sales WHERE product IS NOT NULL GROUP BY product
),
counted AS (SELECT product, count(*) AS found, count(description) AS named FROM descriptions GROUP BY product)
SELECT product, stores, quantity, coalesce(found, 0) AS descriptions,
       CASE WHEN NOT EXISTS (SELECT 1 FROM product_info WHERE master_sku_cd = sold.product) THEN 'unlisted'
            WHEN found IS NULL THEN 'unstocked'
            WHEN found > 1 THEN 'ambiguous'
            WHEN named = 0 THEN 'unnamed'
            ELSE 'ok' END AS status
FROM sold LEFT JOIN counted USING (product)
"""
