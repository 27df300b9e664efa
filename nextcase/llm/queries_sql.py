"""The exact queries of `nextcase.llm.queries`, written in DuckDB SQL for tables with unique ``doc_id`` values."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORDS_CTE = f"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts)
"""


def _build_coverage_cte(window_words: int, partition_by: str) -> str:
    """Build CTEs that flag words covered by a ``window_words``-word window repeated in its ``partition_by`` group."""
    return f"""
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_words - 1} FOLLOWING
    ) AS spelling
    FROM placed
),
judged AS (SELECT *, place + {window_words - 1} <= n AND count(*) OVER (PARTITION BY {partition_by}) > 1 AS again FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(again) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN {window_words - 1} PRECEDING AND CURRENT ROW
    ) AS repeated
    FROM judged
)
"""


PASSAGE_REMOVAL_SQL = f"""
WITH {_WORDS_CTE}, {_build_coverage_cte(35, "spelling")}
SELECT doc_id, count(word) AS n_words, count(word) FILTER (repeated) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT repeated), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

QUALITY_RULES_SQL = f"""
WITH {_WORDS_CTE}, {_build_coverage_cte(3, "doc_id, spelling")},
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '{_WORD_PATTERN}') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '{_WORD_PATTERN}')
),
marked AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) > 5 AS frequent
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed_lines,
        sum(len(normalised)) FILTER (frequent) AS removed_words
    FROM marked GROUP BY doc_id
),
by_word AS (
    SELECT doc_id, sum(length(word)) AS characters, count(*) FILTER (repeated) AS repeats FROM covered GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(characters, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
    NOT base_failed AND 2 * n_removed_words <= n_words AND n_words - n_removed_words >= 25 AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""
