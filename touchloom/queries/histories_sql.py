"""DuckDB reference SQL for :mod:`touchloom.queries.histories`."""

from touchloom.queries.common_sql import (
    ENTRY_TIME,
    HISTORY_ITEM,
    histories_by_name,
    utc_date,
)

CUSTOMER_ROLLUP = """
SELECT regarding, max(description) AS description, max(customerid) AS customerid
FROM activity_touchpoints GROUP BY regarding
"""

ROLLUP_IGNORING_CASE = """
SELECT lower(rtrim(t.regarding, ' ')) AS name_key, min(t.regarding) AS regarding,
       count(DISTINCT t.regarding) AS spellings, count(*) AS touchpoints,
       max(description) AS description, max(customerid) AS customerid
FROM activity_touchpoints t GROUP BY name_key
"""

DESCRIPTIONS_FOR_NAME = """
SELECT description FROM activity_touchpoints WHERE regarding = 'O''Brivane Trading'
"""

JOIN_CUSTOMER_HISTORY = f"""
SELECT r.regarding, r.customerid, r.description AS max_description, t.description,
       t.regarding IS NOT NULL AS has_match
FROM ({CUSTOMER_ROLLUP}) r
LEFT JOIN activity_touchpoints t ON t.regarding = coalesce(r.regarding, '')
"""

COMPACT_TOUCHPOINTS = f"""
SELECT customerid, regarding, subject, description, count(*) AS copies, min(entry) AS first_entry,
       max(entry) AS last_entry, {utc_date("min(entry)")} AS entry_date,
       count(*) - count(entry) AS unreadable_times
FROM (SELECT *, {ENTRY_TIME} AS entry FROM activity_touchpoints)
GROUP BY customerid, regarding, subject, description
"""

BUILD_PROMPTS = f"""
SELECT regarding, item_count, length(prompt) AS prompt_chars, md5(prompt) AS prompt_md5
FROM (
    SELECT *, 'Summarize the contacts with customer ' || coalesce(regarding, '')
              || ' in one paragraph of at most 30 words.' || chr(10) || history AS prompt
    FROM {histories_by_name()}
)
"""

BUDGET_HISTORIES = f"""
WITH items AS (
    SELECT regarding, {HISTORY_ITEM} AS item, count(*) OVER (PARTITION BY regarding) AS items_total,
           row_number() OVER (
               PARTITION BY regarding ORDER BY {ENTRY_TIME} DESC NULLS LAST, {HISTORY_ITEM}
           ) AS place
    FROM activity_touchpoints WHERE regarding IS NOT NULL
),
kept AS (
    SELECT *, sum(length(item)) OVER (PARTITION BY regarding ORDER BY place) AS chars
    FROM items QUALIFY place = 1 OR (place <= 50 AND chars <= 8000)
)
SELECT regarding, left(string_agg(item, '' ORDER BY place), 8000) AS history, items_total,
       count(*)::INT AS items_kept, count(*) < items_total OR max(chars) > 8000 AS was_cut
FROM kept GROUP BY regarding, items_total
"""


def _pieces(limit: int) -> str:
    return f"""
    WITH RECURSIVE items AS (
        SELECT regarding, {HISTORY_ITEM} AS item,
               row_number() OVER (PARTITION BY regarding ORDER BY {HISTORY_ITEM}) AS item_no
        FROM activity_touchpoints WHERE regarding IS NOT NULL
    ),
    slices AS MATERIALIZED (
        SELECT regarding, substring(item, start, {limit}) AS text, length(text) AS chars,
               row_number() OVER (PARTITION BY regarding ORDER BY item_no, start) AS place
        FROM (SELECT *, unnest(generate_series(1, length(item), {limit})) AS start FROM items)
    ),
    walk(regarding, place, piece_no, fill) AS (
        SELECT DISTINCT regarding, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM slices
        UNION ALL
        SELECT slices.regarding, slices.place, piece_no + (fill + chars > {limit})::INT,
               if(fill + chars > {limit}, chars, fill + chars)
        FROM walk
        JOIN slices ON slices.regarding = walk.regarding AND slices.place = walk.place + 1
    )
    SELECT regarding, piece_no, string_agg(text, '' ORDER BY place) AS piece_text,
           sum(chars)::INT AS piece_chars
    FROM slices JOIN walk USING (regarding, place) GROUP BY regarding, piece_no
    """


SPLIT_LONG_HISTORIES = _pieces(8000)

HISTORY_CONCAT = f"""
SELECT regarding, customerid, item_count, length(whole.history) AS history_chars,
       coalesce(piece_no, 0) AS piece_no, coalesce(piece_text, '') AS history
FROM {histories_by_name()} whole LEFT JOIN ({_pieces(2_000_000)}) USING (regarding)
"""
