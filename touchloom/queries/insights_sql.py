"""DuckDB reference SQL for the queries in :mod:`touchloom.queries.insights` with exact results."""

from touchloom.queries.common_sql import (
    CURRENT_ACTIVITIES,
    ENTRY_TIME,
    PLAIN_DESCRIPTION,
    SERVED_FEEDBACK,
    TOUCHPOINT_EVENTS,
    utc_date,
    seconds_between,
)

CUSTOMER_OVERVIEW = f"""
WITH contacts AS (
    SELECT customerid,
           first(regarding ORDER BY createdon DESC, regarding DESC)
               FILTER (regarding IS NOT NULL) AS regarding,
           count(*) FILTER (channel = 'email') AS emails,
           count(*) FILTER (channel = 'task') AS tasks,
           count(*) FILTER (channel = 'phonecall') AS phonecalls,
           min(createdon) AS first_contact, max(createdon) AS last_contact
    FROM {CURRENT_ACTIVITIES} WHERE customerid IS NOT NULL GROUP BY customerid
)
SELECT contacts.*, s.customerid IS NOT NULL AS has_feedback, generatedtext, imageurl
FROM contacts LEFT JOIN {SERVED_FEEDBACK} s ON s.customerid = contacts.customerid
"""

CUSTOMER_TIMELINE = f"""
SELECT channel, activityid, customerid, createdon, row_number() OVER in_order AS contact_no,
       lag(channel) OVER in_order AS previous_channel,
       {seconds_between("lag(createdon) OVER in_order", "createdon")} AS gap_seconds,
       {PLAIN_DESCRIPTION} AS description
FROM {CURRENT_ACTIVITIES} WHERE customerid IS NOT NULL
WINDOW in_order AS (
    PARTITION BY customerid
    ORDER BY createdon, list_position(['email', 'task', 'phonecall'], channel), activityid
)
"""

EMAIL_THREADS = f"""
WITH RECURSIVE emails AS MATERIALIZED (
    SELECT activityid, parentactivityid AS parent, customerid
    FROM {CURRENT_ACTIVITIES} WHERE channel = 'email'
),
threads(activityid, thread_id, reply_depth, customerid) AS (
    SELECT activityid, activityid, 0, customerid FROM emails
    WHERE parent IS NULL OR parent = activityid OR parent NOT IN (SELECT activityid FROM emails)
    UNION ALL
    SELECT e.activityid, thread_id, reply_depth + 1, coalesce(e.customerid, t.customerid)
    FROM threads t JOIN emails e ON e.parent = t.activityid AND e.parent <> e.activityid
)
SELECT activityid, thread_id, reply_depth,
       nullif(count(thread_id) OVER (PARTITION BY thread_id), 0) AS thread_size,
       coalesce(threads.customerid, emails.customerid) AS customerid
FROM emails LEFT JOIN threads USING (activityid)
"""

EMAIL_RESPONSE_TIMES = f"""
WITH emails AS (SELECT * FROM {CURRENT_ACTIVITIES} WHERE channel = 'email')
SELECT e.activityid, e.customerid, e.createdon AS received_at, r.activityid AS reply_id,
       r.createdon AS replied_at, {seconds_between("e.createdon", "r.createdon")} AS response_seconds
FROM emails e LEFT JOIN emails r ON r.parentactivityid = e.activityid AND r.directioncode
WHERE NOT e.directioncode
QUALIFY row_number() OVER (PARTITION BY e.activityid ORDER BY r.createdon, r.activityid) = 1
"""

REPEAT_CONTACTS = f"""
SELECT date_trunc('week', {utc_date("createdon")})::DATE AS week_start, category,
       count(*) AS contacts,
       count(*) FILTER (createdon <= previous + INTERVAL 168 HOUR) AS repeats,
       repeats / contacts AS repeat_rate
FROM (
    SELECT *, lag(createdon) OVER (PARTITION BY customerid, category ORDER BY createdon) AS previous
    FROM {CURRENT_ACTIVITIES} WHERE customerid IS NOT NULL AND category IS NOT NULL
)
GROUP BY week_start, category
"""

RENAMED_CUSTOMERS = f"""
SELECT customerid, regarding, count(*) AS touchpoints, min(entry) AS first_entry,
       max(entry) AS last_entry, count(*) OVER (PARTITION BY customerid) AS names,
       row_number() OVER (
           PARTITION BY customerid ORDER BY max(entry) DESC NULLS LAST, regarding DESC
       ) = 1 AS is_latest
FROM (SELECT *, {ENTRY_TIME} AS entry FROM activity_touchpoints WHERE regarding <> '')
GROUP BY customerid, regarding QUALIFY names > 1
"""

NAMESAKE_AUDIT = """
SELECT regarding, customerid, count(*) AS touchpoints,
       count(*) / sum(count(*)) OVER same_name AS name_share,
       max(customerid) OVER same_name AS owner_id,
       coalesce(max(description) = max(max(description)) OVER same_name, false)
           AS has_max_description
FROM activity_touchpoints WHERE regarding IS NOT NULL
GROUP BY regarding, customerid
WINDOW same_name AS (PARTITION BY regarding)
QUALIFY count(*) OVER same_name > 1
"""

ENTANGLED_CUSTOMERS = """
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT customerid, nullif(regarding, '') AS name FROM activity_touchpoints
),
reached(customerid, other) AS (
    SELECT customerid, customerid FROM pairs
    UNION
    SELECT reached.customerid, b.customerid
    FROM reached JOIN pairs a ON a.customerid = other JOIN pairs b ON b.name = a.name
),
members AS (SELECT customerid, min(other) AS set_id FROM reached GROUP BY customerid),
sizes AS (
    SELECT set_id, count(DISTINCT customerid) AS set_ids, count(DISTINCT name) AS set_names
    FROM members JOIN pairs USING (customerid) GROUP BY set_id
)
SELECT customerid, set_id, set_ids, set_names FROM members JOIN sizes USING (set_id)
"""

FEEDBACK_COVERAGE = """
WITH counts AS (
    SELECT customerid, count(*) FILTER (NOT is_feedback) AS touchpoints,
           count(*) FILTER (is_feedback) AS feedback_rows
    FROM (
        SELECT customerid, false AS is_feedback FROM activity_touchpoints
        UNION ALL SELECT customerid, true FROM generated_text
    )
    WHERE customerid IS NOT NULL GROUP BY customerid
),
near_feedback AS (
    SELECT customerid FROM activity_touchpoints
    WHERE regarding <> '' AND regarding IN (
        SELECT regarding FROM activity_touchpoints SEMI JOIN generated_text USING (customerid)
    )
)
SELECT *, CASE WHEN touchpoints = 0 THEN 'orphan' WHEN feedback_rows > 0 THEN 'covered'
               WHEN customerid IN (FROM near_feedback) THEN 'merged' ELSE 'missing' END AS coverage
FROM counts
"""

RECONCILE_INGEST = f"""
SELECT customerid, count(*) FILTER (kind = 'activity') AS activities,
       count(*) FILTER (kind = 'landed') AS landed, count(*) FILTER (kind = 'pending') AS pending,
       landed + pending - activities AS surplus,
       CASE sign(surplus) WHEN -1 THEN 'short' WHEN 0 THEN 'even' ELSE 'over' END AS verdict
FROM (
    SELECT customerid, 'activity' AS kind FROM {CURRENT_ACTIVITIES} WHERE customerid IS NOT NULL
    UNION ALL SELECT customerid, 'landed' FROM activity_touchpoints
    UNION ALL SELECT customerid, 'pending' FROM {TOUCHPOINT_EVENTS}
)
GROUP BY customerid
"""

CUSTOMER_KEY_TERMS = r"""
WITH scored AS (
    SELECT customerid, term, count(*) AS occurrences,
           count(*) * ln(
               (SELECT count(DISTINCT customerid) FROM activity_touchpoints)
               / count(*) OVER (PARTITION BY term)
           ) AS score
    FROM (
        SELECT customerid, lower(unnest(regexp_extract_all(description, '\p{L}{4,}'))) AS term
        FROM activity_touchpoints
    )
    GROUP BY customerid, term
)
SELECT customerid,
       row_number() OVER (PARTITION BY customerid ORDER BY round(score, 6) DESC, term)::INT
           AS term_rank,
       term, occurrences, score
FROM scored QUALIFY term_rank <= 5
"""


def _words(text_expr: str) -> str:
    matches = rf"regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]{{4,}}')"
    return f"list_distinct(list_transform({matches}, lambda found: lower(found)))"


SUMMARY_GROUNDING = f"""
WITH summaries AS (
    SELECT *, list_filter(
        {_words("generatedtext")}, lambda word: NOT list_contains({_words("customer")}, word)
    ) AS claimed
    FROM (SELECT DISTINCT customer, generatedtext FROM generated_text)
    WHERE customer IS NOT NULL AND generatedtext IS NOT NULL
),
vocabularies AS (
    SELECT regarding AS customer, list(DISTINCT word) AS written
    FROM (SELECT regarding, unnest({_words("description")}) AS word FROM activity_touchpoints)
    GROUP BY regarding
)
SELECT customer, generatedtext, len(claimed)::INT AS summary_words,
       len(list_intersect(claimed, coalesce(written, [])))::INT AS backed_words,
       backed_words / nullif(summary_words, 0) AS grounding
FROM summaries LEFT JOIN vocabularies USING (customer)
"""

MARKUP_RESIDUE = r"""
WITH searches AS (
    SELECT customerid, unnest(['entity', 'tag', 'style']) AS residue_kind,
           unnest([
               regexp_extract_all(description, '&#?[A-Za-z0-9]+;'),
               regexp_extract_all(description, '<[^<>]*>'),
               regexp_extract_all(description, '\{[^{}]*:[^{}]*\}')
           ]) AS found
    FROM activity_touchpoints
)
SELECT customerid, residue_kind, count(*) AS touchpoints, sum(len(found))::BIGINT AS finds,
       sum(length(array_to_string(found, '')))::BIGINT AS residue_chars
FROM searches WHERE len(found) > 0 GROUP BY customerid, residue_kind
"""
