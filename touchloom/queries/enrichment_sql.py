"""DuckDB reference SQL for :mod:`touchloom.queries.enrichment`, assuming the offline models."""

from touchloom.queries.common_sql import (
    CHAT_RESULTS,
    IMAGE_EXPIRY,
    IMAGE_RESULTS,
    IMAGE_URL,
    HISTORY_ITEM,
    TOUCHPOINT_EVENTS,
    histories_by_name,
    stub_summary,
    utc_date,
    seconds_between,
)
from touchloom.queries.histories_sql import CUSTOMER_ROLLUP
from touchloom.queries.ingest_sql import INGEST_ACTIVITIES

_SUMMARY = stub_summary("history")
_FEEDBACK = f"{_SUMMARY} AS generatedtext, {IMAGE_URL} AS imageurl"

ACTIVITIES_TO_FEEDBACK = f"""
SELECT coalesce(regarding, '') AS customer, customerid, {_FEEDBACK}
FROM {histories_by_name(f"({INGEST_ACTIVITIES})")}
"""

ENRICH_CUSTOMERS = f"""
SELECT regarding, coalesce(regarding, '') AS customer, customerid, {_FEEDBACK},
       length(history) AS history_chars
FROM {histories_by_name()}
"""

ENRICH_CUSTOMERS_AS_CODED = f"""
WITH histories AS (
    SELECT regarding, customerid, repeat({HISTORY_ITEM}, (
        SELECT count(*) FROM activity_touchpoints t WHERE t.regarding = coalesce(r.regarding, '')
    )) AS history
    FROM ({CUSTOMER_ROLLUP}) r
)
SELECT regarding, coalesce(regarding, '') AS customer, customerid, {_FEEDBACK},
       length(history) AS history_chars
FROM histories
"""

ENRICH_BY_CUSTOMER_ID = f"""
SELECT customerid, customer, {_FEEDBACK}, length(history) AS history_chars
FROM (
    SELECT customerid, coalesce(max(regarding), '') AS customer,
           string_agg({HISTORY_ITEM}, '' ORDER BY {HISTORY_ITEM}) AS history
    FROM activity_touchpoints GROUP BY customerid
)
"""

SUMMARIZE_CUSTOMERS = f"""
SELECT customerid, coalesce(regarding, '') AS customer, {_SUMMARY} AS generated_feedback
FROM {histories_by_name()}
"""

SUMMARIZE_WITH_RETRIES = f"""
SELECT regarding, customerid,
       CASE ending WHEN '0' THEN 'error' WHEN '1' THEN 'no_choice' ELSE 'ok' END AS outcome,
       CASE ending WHEN '0' THEN 3 WHEN '2' THEN 2 WHEN '3' THEN 3 ELSE 1 END AS attempts,
       if(outcome = 'ok', {_SUMMARY}, NULL) AS generatedtext
FROM (SELECT *, right(customerid, 1) AS ending FROM {histories_by_name()})
"""

SUMMARIZE_LONG_HISTORIES = f"""
WITH RECURSIVE levels(regarding, round_no, group_no, input_count, siblings, generatedtext) AS (
    SELECT regarding, 0, row_number() OVER (PARTITION BY regarding ORDER BY {HISTORY_ITEM}), 0,
           count(*) OVER (PARTITION BY regarding), {HISTORY_ITEM}
    FROM activity_touchpoints WHERE regarding IS NOT NULL
    UNION ALL
    SELECT regarding, round_no + 1, (group_no + 19) // 20, count(*)::INT, (siblings + 19) // 20,
           {stub_summary("string_agg(generatedtext, chr(10) ORDER BY group_no)")}
    FROM levels WHERE round_no = 0 OR siblings > 1
    GROUP BY regarding, round_no, (group_no + 19) // 20, siblings
)
SELECT regarding, round_no, group_no, input_count, siblings = 1 AS is_final, generatedtext
FROM levels WHERE round_no > 0
"""

RESUME_ENRICHMENT = f"""
WITH saved AS (
    SELECT customer, call_id, result_text FROM {CHAT_RESULTS} WHERE result_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT regarding, customerid, call_id, coalesce(result_text, {_SUMMARY}) AS generatedtext
FROM {histories_by_name()} LEFT JOIN saved ON customer IS NOT DISTINCT FROM regarding
"""

REFRESH_CHANGED_CUSTOMERS = f"""
WITH everything AS (
    SELECT regarding, customerid, description, false AS is_event FROM activity_touchpoints
    UNION ALL SELECT regarding, customerid, description, true FROM {TOUCHPOINT_EVENTS}
),
kinds AS (
    SELECT regarding AS name, CASE WHEN bool_and(is_event) THEN 'inserted'
           WHEN bool_or(is_event) THEN 'updated' ELSE 'kept' END AS change_kind
    FROM everything GROUP BY regarding
)
SELECT regarding, change_kind, touchpoints, customerid, {_SUMMARY} AS generatedtext
FROM {histories_by_name("everything")} JOIN kinds ON name IS NOT DISTINCT FROM regarding
"""

ILLUSTRATE_SUMMARIES = f"""
SELECT DISTINCT generatedtext, {IMAGE_URL} AS imageurl, 'ok' AS outcome, 1 AS attempts,
       NULL::VARCHAR AS error
FROM generated_text WHERE generatedtext <> ''
"""

REFRESH_IMAGES = f"""
SELECT customer, customerid, generatedtext, if(refreshed, {IMAGE_URL}, imageurl) AS imageurl,
       refreshed
FROM (
    SELECT *, coalesce(generatedtext <> '' AND (
        coalesce(imageurl, '') = '' OR {IMAGE_EXPIRY} <= epoch(TIMESTAMP '2024-02-26 14:37:59')
    ), false) AS refreshed
    FROM generated_text
)
"""

_CALLS = f"""(
    SELECT 'chat' AS model_kind, * FROM {CHAT_RESULTS}
    UNION ALL BY NAME SELECT 'image' AS model_kind, * FROM {IMAGE_RESULTS}
)"""

FIRST_MODEL_RESULTS = f"""
SELECT model_kind, call_id,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed' WHEN result_text IS NULL THEN 'empty'
            ELSE 'ok' END AS outcome,
       result_text
FROM {_CALLS}
"""


def _tokens(name: str) -> str:
    is_integer = f"json_type(chat, '$.usage.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, chat ->> '$.usage.{name}', '0')::BIGINT AS {name}"


_METERED_CALLS = f"""(
    SELECT *, {_tokens("prompt_tokens")}, {_tokens("completion_tokens")}
    FROM (SELECT *, if(model_kind = 'chat', body, NULL) AS chat FROM {_CALLS})
)"""

MODEL_USAGE_DAILY = f"""
SELECT {utc_date("called_at")} AS call_date, model_kind, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 429) AS throttled,
       sum(prompt_tokens)::BIGINT AS prompt_tokens,
       sum(completion_tokens)::BIGINT AS completion_tokens,
       count(*) FILTER ((chat ->> '$.choices[0].finish_reason') = 'length') AS hit_token_cap
FROM {_METERED_CALLS} GROUP BY call_date, model_kind
"""

MODEL_RATE_PEAKS = f"""
SELECT call_date, model_kind, max(calls) AS peak_calls, max(tokens)::BIGINT AS peak_tokens
FROM (
    SELECT {utc_date("called_at")} AS call_date, model_kind, count(*) OVER stretch AS calls,
           sum(prompt_tokens + completion_tokens) OVER stretch AS tokens
    FROM {_METERED_CALLS}
    WINDOW stretch AS (
        PARTITION BY model_kind ORDER BY floor(epoch(called_at)) RANGE 59 PRECEDING
    )
)
GROUP BY call_date, model_kind
"""

MODEL_RETRY_CHAINS = f"""
SELECT customerid, first(call_id ORDER BY called_at, call_id) AS first_call_id,
       min(called_at) AS started_at, count(*) - count(result_text) AS fruitless_calls,
       count(result_text) > 0 AS is_answered,
       {seconds_between("min(called_at)", "max(called_at)")} AS lasted_seconds
FROM (
    SELECT *, count(result_text) OVER (
        PARTITION BY customerid ORDER BY called_at DESC, call_id DESC
    ) AS answers_to_come
    FROM {CHAT_RESULTS}
)
GROUP BY customerid, answers_to_come HAVING fruitless_calls > 0
"""

ARCHIVE_IMAGES = f"""
SELECT customer, customerid, generatedtext,
       if(outcome = 'archived', 'https://archive.invalid/' || sha256(picture) || '.png', imageurl)
           AS imageurl,
       outcome, if(outcome = 'archived', octet_length(picture), NULL) AS image_bytes
FROM (
    SELECT *, unhex('89504E470D0A1A0A') || encode(imageurl) AS picture,
           CASE WHEN coalesce(imageurl, '') = '' THEN 'no_image'
                WHEN starts_with(imageurl, 'https://archive.invalid/') THEN 'kept'
                WHEN {IMAGE_EXPIRY} <= epoch(TIMESTAMP '2024-02-26 14:37:59') THEN 'failed'
                ELSE 'archived' END AS outcome
    FROM generated_text
)
"""

_IS_ERASED = """coalesce(lower(translate(customerid, '{} ', '')) IN (
    SELECT lower(translate(customerid, '{} ', '')) FROM erasure_requests
), false)"""
_SHOULD_DELETE = (
    f"({_IS_ERASED} OR coalesce(customer IN (SELECT name FROM affected), false))"
)

ERASE_CUSTOMERS = f"""
WITH affected AS (
    SELECT regarding AS name FROM activity_touchpoints WHERE {_IS_ERASED}
    UNION SELECT customer FROM generated_text WHERE {_IS_ERASED}
    UNION SELECT customer FROM chat_responses WHERE {_IS_ERASED}
),
remaining AS (SELECT * FROM activity_touchpoints WHERE NOT {_IS_ERASED})
SELECT 'activity_touchpoints' AS table_name, NULL::BIGINT AS call_id, customerid,
       regarding AS customer, description AS content
FROM remaining
UNION ALL
SELECT 'generated_text', NULL, customerid, customer, generatedtext
FROM generated_text WHERE NOT {_SHOULD_DELETE}
UNION ALL
SELECT 'generated_text', NULL, customerid, regarding, {_SUMMARY}
FROM {histories_by_name("remaining")} WHERE regarding IN (SELECT name FROM affected)
UNION ALL
SELECT 'chat_responses', call_id, customerid, customer, response
FROM chat_responses WHERE NOT {_SHOULD_DELETE}
UNION ALL
SELECT 'image_responses', call_id, NULL, NULL, response FROM image_responses
WHERE chat_call_id NOT IN (SELECT call_id FROM chat_responses WHERE {_SHOULD_DELETE})
"""
