"""Reference SQL for the sales ingestion queries."""

from nextcase.plans.shared_sql import DELIVERY_LINES, MARKET_CELLS, EXTRACT_RECORDS

SALES_EXTRACT_LOAD = f"""
WITH {EXTRACT_RECORDS}
SELECT object_key, market, store, product, quantity FROM records WHERE fault IS NULL
"""

SALES_EXTRACT_AUDIT = f"""
WITH {EXTRACT_RECORDS},
files AS (
    SELECT object_key, first_value(object_key) OVER (PARTITION BY body ORDER BY uploaded_at, object_key) AS original
    FROM extract_files
)
SELECT object_key, count(line_no) AS records, count(*) FILTER (fault = 'width') AS wrong_width,
       count(*) FILTER (fault = 'quantity') AS bad_quantity, count(line_no) FILTER (fault IS NULL) AS accepted,
       coalesce(sum(quantity), 0) AS quantity, nullif(original, object_key) AS copy_of
FROM files LEFT JOIN records USING (object_key)
GROUP BY object_key, original
"""

SALES_EXTRACT_UPSERT = f"""
WITH {MARKET_CELLS}, {EXTRACT_RECORDS}
SELECT market, store, product, coalesce(quantity, cell) AS quantity, cell AS previous_quantity, source_key
FROM cells FULL JOIN winners USING (market, store, product)
"""

MARKET_FILE_EXPORT = """
SELECT 'exports/ninety-day-sales-' || mkt_cd AS object_key,
       tdlinx_store_cd AS store, master_pkg_sku_cd AS product, l90_ty_qty AS quantity
FROM depletions WHERE mkt_cd IN ('AL', 'AK', 'IL')
"""

SALES_VALIDATION = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY mkt_cd, tdlinx_store_cd, master_pkg_sku_cd, l90_ty_qty, l90_ly_qty
    ) AS copy_no
    FROM depletions
    LEFT JOIN (SELECT DISTINCT master_sku_cd FROM product_info) ON master_sku_cd = master_pkg_sku_cd
)
SELECT mkt_cd AS market, count(*) AS total_rows,
       count(*) FILTER (mkt_cd IS NULL OR tdlinx_store_cd IS NULL OR master_pkg_sku_cd IS NULL) AS null_code_rows,
       count(*) FILTER (l90_ty_qty IS NULL OR NOT isfinite(l90_ty_qty)) AS missing_rows,
       count(*) FILTER (isfinite(l90_ty_qty) AND l90_ty_qty < 0) AS negative_rows,
       count(*) FILTER (l90_ty_qty = 0) AS zero_rows,
       count(*) FILTER (NOT regexp_full_match(tdlinx_store_cd, '[0-9]{7}')) AS odd_store_rows,
       count(*) FILTER (master_pkg_sku_cd IS NOT NULL AND master_sku_cd IS NULL) AS unlisted_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM numbered
GROUP BY mkt_cd
"""

NINETY_DAY_TOTALS = f"""
WITH {DELIVERY_LINES},
dated AS (SELECT *, (SELECT max(delivered_at)::DATE FROM depletion_lines) AS as_of FROM lines)
SELECT market AS mkt_cd, store AS tdlinx_store_cd, product AS master_pkg_sku_cd,
       coalesce(sum(qty), 0) AS l90_ty_qty, as_of
FROM dated WHERE delivered_at::DATE > as_of - 90
GROUP BY market, store, product, as_of
"""
