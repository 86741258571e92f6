"""Helpers for parsing the JSON response bodies of chat and image models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.payloads import parse_json_object

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# JSON paths of the response fields to extract. Only the first array element is used.
CHAT_TEXT_PATH = "$.choices[0].message.content"
CHAT_FINISH_REASON_PATH = "$.choices[0].finish_reason"
IMAGE_URL_PATH = "$.data[0].url"


def valid_json_or_null(response: Column) -> Column:
    """Return the response if it is exactly one JSON object, otherwise null."""
    return F.when(parse_json_object(response).isNotNull(), response)


def token_usage(response: Column) -> Column:
    """Extract a chat response's ``prompt_tokens`` and ``completion_tokens`` as a struct."""
    schema = "usage struct<prompt_tokens: bigint, completion_tokens: bigint>"
    return F.from_json(response, schema)["usage"]


def url_expiry(url: Column | str) -> Column:
    """Return an image URL's expiry time in Unix seconds, or null if it never expires."""
    return F.regexp_extract(url, r"[?&]expires=([0-9]+)\z", 1).try_cast("bigint")
