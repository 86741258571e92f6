"""DuckDB reference SQL for :mod:`touchloom.queries.ingest`."""

from touchloom.queries.common_sql import (
    ACTIVITIES,
    ALL_CHANNELS,
    CURRENT_ACTIVITIES,
    IS_LATEST_VERSION,
    PLAIN_DESCRIPTION,
)

UNION_CHANNELS = f"SELECT * FROM {ALL_CHANNELS}"

COUNT_ACTIVITIES = f"""
WITH channels AS (
    SELECT channel, count(activityid) AS exported, count(customerid) AS linked,
           exported - linked AS unlinked, count(DISTINCT activityid) AS distinct_activities
    FROM (VALUES ('email'), ('task'), ('phonecall')) names(channel)
    LEFT JOIN {ACTIVITIES} USING (channel)
    GROUP BY channel
)
SELECT * FROM channels
UNION ALL SELECT 'all', sum(COLUMNS(* EXCLUDE channel))::BIGINT FROM channels
"""

FILTER_LINKED = f"""
SELECT channel, activityid, versionnumber, customerid, regarding, regardingobjecttypecode
FROM {ACTIVITIES} WHERE customerid IS NOT NULL
"""

REJECT_ACTIVITIES = f"""
SELECT channel, activityid, versionnumber, regarding, subject,
       if(regardingobjectid IS NULL, 'no_link', 'no_id') AS reject_reason
FROM {ACTIVITIES} WHERE customerid IS NULL
"""

STRIP_EMAIL_HTML = rf"""
SELECT activityid, versionnumber, {PLAIN_DESCRIPTION} AS plain_text,
       len(regexp_extract_all(coalesce(description, ''), '<[^>\n]*>'))::INT AS tags_removed
FROM crm_emails
"""

PROJECT_TOUCHPOINT = f"""
SELECT channel, activityid, versionnumber, '2/26/2024 2:37:59 PM' AS entrytime, customerid,
       regarding, subject, {PLAIN_DESCRIPTION} AS description
FROM {ACTIVITIES} WHERE customerid IS NOT NULL
"""

INGEST_ACTIVITIES = f"""
SELECT entrytime, customerid, regarding, subject, description FROM ({PROJECT_TOUCHPOINT})
"""

MERGE_ACTIVITY_EXPORTS = f"""
SELECT channel, activityid, versionnumber, modifiedon, customerid, regarding, subject, description
FROM {CURRENT_ACTIVITIES}
"""

INGEST_CHANGED_ACTIVITIES = f"""
WITH versions AS (
    SELECT channel, activityid, versionnumber, modifiedon,
           CASE WHEN customerid IS NOT NULL
                THEN [customerid, regarding, subject, {PLAIN_DESCRIPTION}] END AS content
    FROM {ACTIVITIES}
),
last_run AS (
    SELECT * FROM versions WHERE modifiedon < TIMESTAMPTZ '2024-01-27 00:00:00+00'
    QUALIFY {IS_LATEST_VERSION}
),
this_run AS (SELECT * FROM versions QUALIFY {IS_LATEST_VERSION}),
changes AS (
    SELECT channel, activityid, coalesce(this_run.content, last_run.content) AS shown,
           CASE WHEN last_run.content IS NULL THEN 'new'
                WHEN this_run.content IS NULL THEN 'withdrawn' ELSE 'changed' END AS change_kind
    FROM this_run LEFT JOIN last_run USING (channel, activityid)
    WHERE this_run.content IS DISTINCT FROM last_run.content
)
SELECT channel, activityid, change_kind, shown[1] AS customerid, shown[2] AS regarding,
       shown[3] AS subject, shown[4] AS description
FROM changes
"""
