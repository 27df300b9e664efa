"""Common table expressions shared by the reference SQL queries.

They favor readability over performance: they sort whole tables and score every pair.
"""


def _rows(table: str, market_expr: str) -> str:
    return f"""
sales AS (
    SELECT {market_expr} AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product,
           CASE WHEN isfinite(l90_ty_qty) THEN l90_ty_qty END AS raw_quantity
    FROM {table}
)"""


def round_to_hundredths(value_expr: str) -> str:
    """Return SQL that rounds ``value_expr`` to two decimal places, half to even."""
    return f"(round_even(({value_expr}) * 100, 0) / 100 + 0.0)"


MARKET_ROWS = _rows("depletions", "mkt_cd")
HOME_ROWS = _rows("home_depletions", "'home'")

_CELLS = """
cells AS (
    SELECT market, store, product, coalesce(sum(raw_quantity), 0) AS cell
    FROM sales
    WHERE market IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
    GROUP BY market, store, product
)"""

MARKET_CELLS = f"{MARKET_ROWS}, {_CELLS}"
HOME_CELLS = f"{HOME_ROWS}, {_CELLS}"


def clamp_bounds_cte(table: str, value_expr: str, condition: str) -> str:
    """Build a CTE of per-market winsorization bounds (10% per tail) over the rows matching ``condition``."""
    return f"""
bounds AS (
    SELECT market, max(x) FILTER (i = n // 10 + 1) AS lower_bound, max(x) FILTER (i = n - n // 10) AS upper_bound
    FROM (
        SELECT market, {value_expr} AS x, count(*) OVER (PARTITION BY market) AS n,
               row_number() OVER (PARTITION BY market ORDER BY {value_expr}) AS i
        FROM {table} WHERE {condition}
    )
    GROUP BY market
)"""


_RATINGS = f"""{clamp_bounds_cte("cells", "cell", "cell > 0")},
ratings AS (
    SELECT market, store, product, cell AS raw_quantity,
           CASE WHEN cell > 0 THEN greatest(lower_bound, least(cell, upper_bound)) ELSE 0 END AS quantity,
           ln(1 + quantity) AS rating
    FROM cells LEFT JOIN bounds USING (market)
)"""

MARKET_RATINGS = f"{MARKET_CELLS}, {_RATINGS}"
HOME_RATINGS = f"{HOME_CELLS}, {_RATINGS}"

GRID = """
grid AS (
    SELECT market, store, product, coalesce(rating, 0) AS rating
    FROM (SELECT DISTINCT market, store FROM cells)
    JOIN (SELECT DISTINCT market, product FROM cells) USING (market)
    LEFT JOIN ratings USING (market, store, product)
)"""

_DOT = "list_dot_product(s.features::DOUBLE[], p.features::DOUBLE[]) + 0.0"

SCORES = f"""
scores AS (
    SELECT mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product, {_DOT} AS score
    FROM store_factors s JOIN product_factors p USING (mkt_cd)
)"""

TRIAL_SCORES = f"""
fits AS (
    SELECT param_id, repeat_no,
           pow(0.5, count(*) OVER (PARTITION BY param_id)
                    - greatest(row_number() OVER (PARTITION BY param_id ORDER BY repeat_no) - 1, 1)) AS weight
    FROM (SELECT DISTINCT param_id, repeat_no FROM trial_product_factors)
),
trial_scores AS (
    SELECT param_id, repeat_no, tdlinx_store_cd AS store, master_pkg_sku_cd AS product, {_DOT} AS score
    FROM trial_store_factors s JOIN trial_product_factors p USING (param_id, repeat_no)
),
blends AS (
    SELECT param_id, store, product, sum(weight * score) AS blend
    FROM trial_scores JOIN fits USING (param_id, repeat_no)
    GROUP BY param_id, store, product
)"""

TRIAL_ERRORS = f"""{HOME_RATINGS}, {GRID}, {TRIAL_SCORES},
errors AS (
    SELECT param_id, repeat_no, weight, sqrt(avg(pow(coalesce(score, 0) - rating, 2))) AS rmse
    FROM (SELECT *, 'home' AS market FROM fits)
    JOIN grid USING (market)
    LEFT JOIN trial_scores USING (param_id, repeat_no, store, product)
    GROUP BY param_id, repeat_no, weight
),
winner AS (SELECT param_id FROM errors GROUP BY param_id ORDER BY sum(weight * rmse), param_id LIMIT 1)"""

OFFERS = f"""{MARKET_CELLS}, {SCORES},
open_scores AS (
    SELECT market, store, product, {round_to_hundredths("score")} AS prediction
    FROM scores LEFT JOIN cells USING (market, store, product)
    WHERE {round_to_hundredths("coalesce(cell, 0)")} = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market, store ORDER BY prediction DESC, product)::INT AS rank
    FROM open_scores
),
offers AS (SELECT * FROM ranked WHERE rank <= 5)"""

DESCRIPTIONS = """
descriptions AS (
    SELECT DISTINCT master_sku_cd AS product, master_sku_dsc AS description
    FROM product_info WHERE stock_type_cd IN ('S', 'D')
),
names AS (SELECT product, min(description) AS description FROM descriptions GROUP BY product)"""

DELIVERY_LINES = """
lines AS (
    SELECT DISTINCT line_id, mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product,
           CASE WHEN isfinite(qty) THEN qty END AS qty, delivered_at
    FROM depletion_lines
    WHERE mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL AND master_pkg_sku_cd IS NOT NULL
),
delivered AS (SELECT DISTINCT market, store, product, true AS taken FROM lines WHERE qty > 0)"""

REQUESTS = """
requests AS (SELECT DISTINCT request_id, mkt_cd AS market, tdlinx_store_cd AS store, top_n FROM store_requests)"""

EXTRACT_RECORDS = r"""
file_lines AS (
    SELECT object_key, uploaded_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS texts FROM extract_files)
),
records AS (
    SELECT object_key, uploaded_at, line_no, fields[1] AS market, fields[2] AS store, fields[3] AS product,
           CASE WHEN len(fields) <> 4 THEN 'width'
                WHEN NOT regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?') THEN 'quantity' END AS fault,
           CASE WHEN fault IS NULL THEN try_cast(fields[4] AS DOUBLE) END AS quantity
    FROM (
        SELECT *, [nullif(nullif(field, ''), 'NA') FOR field IN string_split(text, '|')] AS fields
        FROM file_lines WHERE line_no > 1 AND text <> ''
    )
),
winners AS (
    SELECT market, store, product, quantity, object_key AS source_key,
           count(*) OVER (PARTITION BY market, store, product) AS restatements
    FROM records
    WHERE market IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, store, product ORDER BY uploaded_at DESC, object_key DESC, line_no DESC
    ) = 1
)"""
