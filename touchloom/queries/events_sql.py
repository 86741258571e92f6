"""DuckDB reference SQL for :mod:`touchloom.queries.events`."""

from touchloom.queries.common_sql import BOTH_STREAMS, CHAT_RESULTS, IMAGE_RESULTS
from touchloom.queries.ingest_sql import INGEST_ACTIVITIES

PUBLISH_FEEDBACK = """
SELECT customer, customerid, generatedtext, imageurl FROM generated_text WHERE customer IS NOT NULL
"""

PUBLISH_SAVED_FEEDBACK = f"""
SELECT chat.call_id, customer, customerid, chat.result_text AS generatedtext,
       image.result_text AS imageurl
FROM {CHAT_RESULTS} chat JOIN {IMAGE_RESULTS} image ON image.chat_call_id = chat.call_id
WHERE customer IS NOT NULL AND chat.result_text IS NOT NULL AND image.result_text IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY chat.call_id ORDER BY image.called_at DESC, image.call_id DESC
) = 1
"""

QUARANTINE_EVENTS = f"""
SELECT stream_name, event_id, enqueued_at, reject_reason, payload
FROM {BOTH_STREAMS} WHERE reject_reason IS NOT NULL
"""

PUBLISH_WITHIN_LIMIT = f"""
SELECT stream_name, customerid, customer, content, strlen(payload) AS size_bytes,
       if(size_bytes <= max_bytes, 'published', 'too_large') AS outcome
FROM (
    SELECT 'touchpoint' AS stream_name, 8192 AS max_bytes, customerid, regarding AS customer,
           description AS content, to_json(event)::VARCHAR AS payload
    FROM ({INGEST_ACTIVITIES}) event
    UNION ALL
    SELECT 'feedback', 400, customerid, customer, generatedtext, to_json(event)::VARCHAR
    FROM ({PUBLISH_FEEDBACK}) event
)
"""

_QUEUES = """
SELECT event_id, shard_id, octet_length(payload)::BIGINT AS size_bytes,
       row_number() OVER (PARTITION BY shard_id ORDER BY enqueued_at, event_id) AS place
FROM (SELECT DISTINCT * FROM touchpoint_events)
"""

PACK_EVENT_BATCHES = f"""
WITH RECURSIVE queues AS MATERIALIZED ({_QUEUES}),
walk(shard_id, place, open_batch, fill) AS (
    SELECT DISTINCT shard_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queues
    UNION ALL
    SELECT queues.shard_id, queues.place,
           open_batch + (size_bytes <= 8192 AND fill + size_bytes > 8192)::INT,
           CASE WHEN size_bytes > 8192 THEN fill
                WHEN fill + size_bytes > 8192 THEN size_bytes ELSE fill + size_bytes END
    FROM walk JOIN queues ON queues.shard_id = walk.shard_id AND queues.place = walk.place + 1
)
SELECT event_id, shard_id, size_bytes, if(size_bytes <= 8192, open_batch, NULL) AS batch_no
FROM queues JOIN walk USING (shard_id, place)
"""

PACK_SINGLE_BATCH = f"""
WITH RECURSIVE queues AS MATERIALIZED ({_QUEUES}),
walk(shard_id, place, is_sent, fill) AS (
    SELECT DISTINCT shard_id, 0::BIGINT, false, 0::BIGINT FROM queues
    UNION ALL
    SELECT queues.shard_id, queues.place, fill + size_bytes <= 8192,
           if(fill + size_bytes <= 8192, fill + size_bytes, fill)
    FROM walk JOIN queues ON queues.shard_id = walk.shard_id AND queues.place = walk.place + 1
)
SELECT event_id, shard_id, size_bytes, is_sent FROM queues JOIN walk USING (shard_id, place)
"""
