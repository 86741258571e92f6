"""DuckDB SQL queries that reproduce the final results of :mod:`touchloom.queries.streams`."""

from touchloom.queries.common_sql import (
    BOTH_STREAMS,
    FEEDBACK_EVENTS,
    HISTORY_ITEM,
    REQUESTS,
    SERVED_FEEDBACK,
    TOUCHPOINT_EVENTS,
    stub_summary,
    seconds_between,
)

LAND_TOUCHPOINTS = f"""
SELECT event_id, entrytime, customerid, regarding, subject, description FROM {TOUCHPOINT_EVENTS}
"""

LAND_FEEDBACK = f"""
SELECT event_id, customer, customerid, generatedtext, imageurl FROM {FEEDBACK_EVENTS}
"""

UPSERT_CURRENT_FEEDBACK = f"""
SELECT customerid, customer, generatedtext, imageurl, event_id, enqueued_at
FROM (SELECT * FROM {SERVED_FEEDBACK} UNION ALL BY NAME SELECT * FROM {FEEDBACK_EVENTS})
QUALIFY row_number() OVER (
    PARTITION BY customerid ORDER BY enqueued_at DESC NULLS LAST, event_id DESC
) = 1
"""

STREAM_CUSTOMER_ROLLUP = f"""
SELECT regarding, max(description) AS description, max(customerid) AS customerid,
       count(*) AS touchpoints, max(enqueued_at) AS last_enqueued_at
FROM {TOUCHPOINT_EVENTS} GROUP BY regarding
"""

STREAM_EVENT_VOLUME = f"""
SELECT stream_name, time_bucket(INTERVAL 1 HOUR, enqueued_at, 'UTC') AS hour_start,
       count(*) AS event_count, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(reject_reason) AS invalid_events, sum(octet_length(payload))::BIGINT AS total_bytes,
       max(octet_length(payload))::BIGINT AS largest_bytes
FROM {BOTH_STREAMS} GROUP BY stream_name, hour_start
"""

STREAM_REQUEST_HIT_RATE = f"""
SELECT window_start, count(*) AS requests, count(*) FILTER (is_hit) AS hits,
       hits / requests AS hit_rate
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, requested_at, 'UTC')
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           customerid IN (SELECT customerid FROM generated_text) AS is_hit
    FROM {REQUESTS}
)
GROUP BY window_start
"""

STREAM_FEEDBACK_DELAY = f"""
SELECT t.event_id, t.customerid, f.event_id AS feedback_event_id,
       {seconds_between("t.enqueued_at", "f.enqueued_at")} AS delay_seconds
FROM {TOUCHPOINT_EVENTS} t
LEFT JOIN {FEEDBACK_EVENTS} f ON f.customerid = t.customerid
    AND f.enqueued_at BETWEEN t.enqueued_at AND t.enqueued_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY f.enqueued_at, f.event_id) = 1
"""

STREAM_SUMMARIZE_BURSTS = f"""
WITH flagged AS (
    SELECT *, enqueued_at > lag(enqueued_at) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM {TOUCHPOINT_EVENTS}
    WINDOW in_order AS (PARTITION BY customerid ORDER BY enqueued_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS burst_no FROM flagged
    WINDOW in_order AS (PARTITION BY customerid ORDER BY enqueued_at, event_id)
)
SELECT customerid, min(enqueued_at) AS burst_start, max(enqueued_at) AS burst_end,
       count(*) AS touchpoints,
       {stub_summary(f"string_agg({HISTORY_ITEM}, '' ORDER BY enqueued_at, event_id)")} AS generatedtext
FROM numbered GROUP BY customerid, burst_no
"""
