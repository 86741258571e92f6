"""DuckDB SQL equivalents of the queries in :mod:`touchloom.queries.serving`."""

from touchloom.queries.common_sql import (
    FEEDBACK_EVENTS,
    IMAGE_EXPIRY,
    REQUESTS,
    SERVED_FEEDBACK,
    SERVING_ORDER,
    TOUCHPOINT_EVENTS,
    WORD_COUNT,
    utc_date,
    seconds_between,
)

LIST_FEEDBACK = """
SELECT coalesce(customer, '') AS customer, customerid,
       coalesce(generatedtext, '') AS generatedtext, imageurl
FROM generated_text
"""

EXPORT_FEEDBACK = LIST_FEEDBACK

COUNT_FEEDBACK = (
    "SELECT count(*) AS feedback_rows, count(*) > 0 AS found FROM generated_text"
)

FEEDBACK_BY_ID = f"""
SELECT customer, customerid, generatedtext, imageurl
FROM generated_text WHERE customerid = '7c1e4b52-9a30-4d6f-8e21-5b0d3fa6c901'
ORDER BY {SERVING_ORDER} LIMIT 1
"""

FIRST_FEEDBACK_PER_CUSTOMER = f"SELECT * FROM {SERVED_FEEDBACK}"

ANSWER_FEEDBACK_REQUESTS = f"""
SELECT request_id, r.customerid, s.customerid IS NOT NULL AS found, customer, generatedtext,
       imageurl
FROM {REQUESTS} r LEFT JOIN {SERVED_FEEDBACK} s ON s.customerid = r.customerid
"""

REQUEST_MISS_REASONS = f"""
SELECT customerid, requests, last_requested_at,
       CASE WHEN cleaned IN (SELECT customerid FROM generated_text) THEN 'id_form'
            WHEN cleaned IN (SELECT customerid FROM {FEEDBACK_EVENTS}) THEN 'not_landed'
            WHEN cleaned IN (SELECT customerid FROM activity_touchpoints) THEN 'no_feedback'
            ELSE 'unknown' END AS miss_reason
FROM (
    SELECT customerid, count(*) AS requests, max(requested_at) AS last_requested_at,
           translate(lower(customerid), '{{}} ', '') AS cleaned
    FROM {REQUESTS} ANTI JOIN generated_text USING (customerid) GROUP BY customerid
)
"""

FEEDBACK_AS_OF_REQUEST = f"""
WITH published AS (
    SELECT * FROM {FEEDBACK_EVENTS}
    QUALIFY event_id = max(event_id) OVER (PARTITION BY customerid, enqueued_at)
)
SELECT request_id, r.customerid, event_id, generatedtext,
       {seconds_between("enqueued_at", "requested_at")} AS age_seconds
FROM {REQUESTS} r
ASOF LEFT JOIN published p ON p.customerid = r.customerid AND requested_at >= enqueued_at
"""

FEEDBACK_VERSIONS = f"""
WITH flagged AS (
    SELECT *, [generatedtext] IS DISTINCT FROM lag([generatedtext]) OVER in_order AS opens
    FROM {FEEDBACK_EVENTS}
    WINDOW in_order AS (PARTITION BY customerid ORDER BY enqueued_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS version_no FROM flagged
    WINDOW in_order AS (PARTITION BY customerid ORDER BY enqueued_at, event_id)
)
SELECT customerid, version_no, generatedtext, count(*) AS event_count,
       min(enqueued_at) AS valid_from,
       lead(min(enqueued_at)) OVER (PARTITION BY customerid ORDER BY version_no) AS valid_to
FROM numbered GROUP BY customerid, version_no, generatedtext
"""

STALE_FEEDBACK = f"""
SELECT customerid, last_feedback_at, count(*) AS waiting, min(enqueued_at) AS waiting_since
FROM {TOUCHPOINT_EVENTS}
LEFT JOIN (
    SELECT customerid, max(enqueued_at) AS last_feedback_at FROM {FEEDBACK_EVENTS} GROUP BY 1
) USING (customerid)
WHERE last_feedback_at IS NULL OR enqueued_at > last_feedback_at
GROUP BY customerid, last_feedback_at
"""

BROKEN_IMAGES_SERVED = f"""
SELECT {utc_date("requested_at")} AS request_date, count(*) AS answered,
       count(*) FILTER (coalesce(imageurl, '') = '') AS no_image,
       count(*) FILTER ({IMAGE_EXPIRY} <= epoch(requested_at)) AS expired_image
FROM {REQUESTS} JOIN {SERVED_FEEDBACK} USING (customerid) GROUP BY request_date
"""

FEEDBACK_RULE_AUDIT = f"""
SELECT count(*) AS feedback_rows, count(DISTINCT customerid) AS customers,
       count(*) FILTER (customerid IS NULL) AS no_id,
       count(*) FILTER (coalesce(customer, '') = '') AS no_name,
       count(*) FILTER (coalesce(imageurl, '') = '') AS no_image,
       count(*) FILTER ({WORD_COUNT} = 0) AS no_text,
       count(*) FILTER ({WORD_COUNT} > 30) AS over_limit,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM generated_text)) AS exact_copies,
       count(*) - count(DISTINCT customerid) AS never_served
FROM generated_text
"""

SAMPLE_FEEDBACK_FOR_REVIEW = f"""
SELECT customerid, stratum, count(*) OVER (PARTITION BY stratum) AS stratum_size, generatedtext,
       imageurl
FROM (
    SELECT *, CASE WHEN {WORD_COUNT} = 0 THEN 'empty' WHEN {WORD_COUNT} > 30 THEN 'too_long'
                   ELSE 'normal' END AS stratum
    FROM {SERVED_FEEDBACK}
)
QUALIFY row_number() OVER (
    PARTITION BY stratum ORDER BY md5('review:' || customerid), customerid
) <= 50
"""
