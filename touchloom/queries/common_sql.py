"""DuckDB SQL fragments shared by multiple queries."""

HISTORY_ITEM = "'Email:' || chr(10) || coalesce(description, '') || chr(10)"
PLAIN_DESCRIPTION = r"regexp_replace(coalesce(description, ''), '<[^>\n]*>', '', 'g')"
IMAGE_URL = "'https://images.invalid/1024x1024/' || md5(generatedtext) || '.png'"
IMAGE_EXPIRY = (
    "try_cast(regexp_extract(imageurl, '[?&]expires=([0-9]+)$', 1) AS HUGEINT)"
)
SERVING_ORDER = "generatedtext NULLS LAST, imageurl NULLS LAST, customer NULLS LAST"
WORD_COUNT = r"len(regexp_extract_all(coalesce(generatedtext, ''), '[^ \t\r\n]+'))"

ENTRY_TIME = r"""timezone('UTC', CASE
    WHEN regexp_full_match(entrytime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
        THEN try_strptime(entrytime, '%-m/%-d/%Y %-I:%M:%S %p')
    WHEN regexp_full_match(entrytime, '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(entrytime, '%d.%m.%Y %H:%M:%S')
END)"""

ALL_CHANNELS = """(
    SELECT 'email' AS channel, * FROM crm_emails
    UNION ALL BY NAME SELECT 'task' AS channel, * FROM crm_tasks
    UNION ALL BY NAME SELECT 'phonecall' AS channel, * FROM crm_phonecalls
)"""

ACTIVITIES = f"""(
    SELECT *, lower(translate(regardingobjectid.id, '{{}}', '')) AS customerid,
           regardingobjectid.name AS regarding
    FROM {ALL_CHANNELS}
)"""

IS_LATEST_VERSION = "row_number() OVER (PARTITION BY channel, activityid ORDER BY versionnumber DESC) = 1"
CURRENT_ACTIVITIES = f"(SELECT * FROM {ACTIVITIES} QUALIFY {IS_LATEST_VERSION})"

SERVED_FEEDBACK = f"""(
    SELECT customerid, customer, generatedtext, imageurl
    FROM generated_text WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY {SERVING_ORDER}) = 1
)"""

REQUESTS = "(SELECT DISTINCT * FROM feedback_requests)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def stub_summary(history: str) -> str:
    """Return SQL that reproduces the offline chat stub's summary of a history."""
    tokens = rf"regexp_extract_all({history}, '[^ \t\r\n]+')"
    words = f"list_filter({tokens}, lambda token: token <> 'Email:')[1:30]"
    return f"coalesce(array_to_string({words}, ' '), '')"


def histories_by_name(touchpoints: str = "activity_touchpoints") -> str:
    """Return a subquery with the max customer ID, row count and full history for each name."""
    return f"""(
        SELECT regarding, max(customerid) AS customerid, count(*) AS touchpoints,
               count(regarding) AS item_count,
               if(regarding IS NULL, '', string_agg({HISTORY_ITEM}, '' ORDER BY {HISTORY_ITEM})) AS history
        FROM {touchpoints} GROUP BY regarding
    )"""


def json_object(text: str) -> str:
    """Return SQL that evaluates to the text if it is a single JSON object, or null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def decoded_events(table: str, *keys: str) -> str:
    """Return a subquery of deduplicated events with delivery count, fields and reject reason."""
    field_exprs = "".join(
        f", body ->> '$.{key}' AS {key.lower()}" for key in ("customerId", *keys)
    )
    return f"""(
        SELECT * EXCLUDE (text, body){field_exprs},
               CASE WHEN text IS NULL THEN 'bad_encoding' WHEN body IS NULL THEN 'malformed'
                    WHEN customerid IS NULL THEN 'no_id' END AS reject_reason
        FROM (
            SELECT *, try(decode(payload)) AS text, {json_object("text")} AS body
            FROM (SELECT *, count(*) AS deliveries FROM {table} GROUP BY ALL)
        )
    )"""


def _valid_events(table: str, *keys: str) -> str:
    return f"(SELECT * FROM {decoded_events(table, *keys)} WHERE reject_reason IS NULL)"


TOUCHPOINT_EVENTS = _valid_events(
    "touchpoint_events", "entryTime", "regarding", "subject", "description"
)
FEEDBACK_EVENTS = _valid_events(
    "feedback_events", "Customer", "GeneratedText", "imageUrl"
)

BOTH_STREAMS = f"""(
    SELECT 'touchpoint' AS stream_name, * FROM {decoded_events("touchpoint_events")}
    UNION ALL SELECT 'feedback', * FROM {decoded_events("feedback_events")}
)"""


def _call_results(table: str, json_path: str) -> str:
    return f"""(
        SELECT *, if(http_status = 200, {json_object("response")}, NULL) AS body,
               nullif(body ->> '{json_path}', '') AS result_text
        FROM (SELECT DISTINCT * FROM {table})
    )"""


CHAT_RESULTS = _call_results("chat_responses", "$.choices[0].message.content")
IMAGE_RESULTS = _call_results("image_responses", "$.data[0].url")
