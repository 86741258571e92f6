"""Tests for column expressions, using known examples and pure Python reference implementations."""

import json
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import event, make_df, collect_records
from touchloom import schemas
from touchloom.functions import clock, responses, text
from touchloom.functions.prompts import PromptTemplate
from touchloom.operators.events import decode, encode_touchpoints

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["out"]
        for row in collect_records(df.select(column_fn(F.col("value")).alias("out")))
    ]


def assert_maps(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_strip_tags(spark):
    cases = {
        None: "",
        "<p>Hi <b>there</b></p>": "Hi there",
        "<p>one</p><p>two</p>": "onetwo",
        "a<x\ny>b": "a<x\ny>b",
        "a<x\ry>b<x y>": "ab",
        "1 < 2 and 3 > 2": "1  2",
        "a &amp; b": "a &amp; b",
        "<style>p{margin:0}</style>x": "p{margin:0}x",
        '<a title="x>y">z</a>': 'y">z',
        "<<a>>": ">",
        "<>": "",
        "a<b $1 \\": "a<b $1 \\",
    }
    assert_maps(spark, text.strip_tags, cases)


@few_large_examples
@given(st.lists(st.text("<>\n\ra", max_size=12), min_size=100, max_size=100))
def test_strip_tags_matches_non_greedy_single_line_regex(spark, texts):
    def strip_and_count(value):
        stripped = text.strip_tags(value)
        return F.struct(stripped, text.count_stripped_tags(value, stripped))

    texts = texts + [value.ljust(text.LONG_TEXT_BYTES + 1) for value in texts]
    actual = [tuple(row.values()) for row in evaluate(spark, strip_and_count, texts)]
    assert actual == [re.subn(r"<[^>\n]*>", "", value) for value in texts]


def test_strip_tags_handles_megabyte_of_unclosed_brackets(spark):
    brackets = "<" * 1_000_000
    assert evaluate(spark, text.strip_tags, [brackets + "\n<b>"]) == [brackets + "\n"]


def test_canonical_id(spark):
    assert_maps(
        spark,
        text.canonical_id,
        {"{AB-1f}": "ab-1f", " a ": " a ", "{}": "", None: None},
    )


def test_count_tokens_splits_only_on_space_tab_cr_and_lf(spark):
    assert_maps(
        spark,
        text.count_tokens,
        {None: 0, " \t\r\n": 0, "a\xa0b\x0bc": 1, " a\tb\n": 2},
    )


def test_split_into_chunks_counts_code_points(spark):
    cases = {"": [""], "ab": ["ab"], "😀😀😀": ["😀😀", "😀"], "abcd": ["ab", "cd"]}
    assert_maps(spark, lambda value: text.split_into_chunks(value, 2), cases)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    fingerprints_df = make_df(spark, pairs * 2, "x string, y string").select(
        text.fingerprint("x", "y")
    )
    assert fingerprints_df.distinct().count() == len(pairs)


def test_format_entry_time_uses_utc(spark):
    cases = {
        datetime(2024, 2, 26, 14, 37, 59, 999_999, UTC): "2/26/2024 2:37:59 PM",
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "3/10/2024 2:30:00 AM",
        datetime(2024, 1, 1, tzinfo=UTC): "1/1/2024 12:00:00 AM",
    }
    assert_maps(spark, clock.format_entry_time, cases, "timestamp")


def test_parse_entry_time_accepts_only_two_formats(spark):
    expected = datetime(2024, 1, 5, 15, 7, 9, tzinfo=UTC)
    invalid = [
        None,
        "",
        "2/30/2024 1:00:00 PM",
        "1/5/2024 13:07:09 PM",
        "1/5/2024 3:07:09 pm",
        "1/5/2024 3:07:09 PM\n",
        "31.04.2024 10:00:00",
        "05.01.2024 24:00:00",
        "04/01/2024 09:44:53",
        "2024-01-05 15:07:09",
    ]
    cases = {"1/5/2024 3:07:09 PM": expected, "05.01.2024 15:07:09": expected}
    assert_maps(spark, clock.parse_entry_time, cases | dict.fromkeys(invalid))


def test_utc_date_rolls_over_at_midnight(spark):
    cases = {
        datetime(2024, 1, 1, tzinfo=UTC): date(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
    }
    assert_maps(spark, clock.utc_date, cases, "timestamp")


def test_naive_datetime_is_treated_as_utc(spark):
    formatted = clock.format_entry_time(
        clock.timestamp_or_now(datetime(2024, 2, 26, 14, 37, 59))
    )
    assert spark.range(1).select(formatted).first()[0] == "2/26/2024 2:37:59 PM"


def test_url_expiry(spark):
    cases = {
        "a?expires=12": 12,
        "a?b&expires=007": 7,
        "a?expires=1&b": None,
        "aexpires=1": None,
    }
    assert_maps(spark, responses.url_expiry, cases | {"a?expires=": None, None: None})


def test_prompt_template_substitutes_name_literally(spark):
    cases = {None: "To , 100%", "$1 {name} %s": "To $1 {name} %s, 100%"}
    assert_maps(spark, PromptTemplate("To {name}, 100%").instruction, cases)


def decoded(spark, payloads) -> list[dict]:
    events_df = make_df(
        spark,
        [event(n, 0, payload) for n, payload in enumerate(payloads)],
        schemas.EVENT,
    )
    return collect_records(decode(events_df, schemas.TOUCHPOINT_KEYS))


# Synthetic invalid payloads, grouped by reject reason.
@pytest.mark.parametrize(
    ("reason", "payloads"),
    {
        "bad_encoding": [
            b'{"customerId":"\xe9"}',
            b"\xff",
            b'{"customerId":"\xed\xa0\x80"}',
        ],
        "malformed": [
            b"",
            b" ",
            b"null",
            b"42",
            b'""',
            b'[{"customerId":"x"}]',
            b'{"customerId":"x"',
            b'{"customerId":"x",}',
            b'{"customerId":"x"} tail',
            b'{"customerId":"x"}{"customerId":"y"}',
            b'{"customerId":"x"},{"customerId":"y"}',
            b'{"customerId":"x"},{"_seal":"1"}]}',
            b'{"customerId":"x"}],"pair":[{"customerId":"y"}',
            b"{'customerId':'x'}",
            b'{"customerId":NaN}',
            b'{"customerId":01}',
            b'{"customerId":"x","other":"raw\ttab"}',
            b'\xef\xbb\xbf{"customerId":"x"}',
        ],
        "no_id": [
            b"{}",
            b'{"CustomerId":"x"}',
            b'{"customerId":null}',
            b'{"a":{"customerId":1}}',
        ],
    }.items(),
)
def test_reject_reasons(spark, reason, payloads):
    actual = {row["payload"]: row["reject_reason"] for row in decoded(spark, payloads)}
    assert actual == dict.fromkeys(payloads, reason)


def test_decode_converts_json_values_to_strings(spark):
    cases = {
        b' \n{"customerId": 7}\r\n': "7",
        b'{"customerId":""}': "",
        b'{"customerId":true,"damaged":"x","_seal":[1]}': "true",
        b'{"customerId": {"a" : [1, 2.5, null]}}': '{"a":[1,2.5,null]}',
        b'{"customerId":"first","customerId":"last"}': "last",
        b'{"customer\\u0049d":"\\ud83d\\ude00"}': "😀",
    }
    rows = decoded(spark, cases)
    assert {row["payload"]: row["customerid"] for row in rows} == cases
    assert {(row["reject_reason"], row["subject"]) for row in rows} == {(None, None)}


def test_decode_preserves_numeric_literals(spark):
    numbers = [
        "1234567890123456789.1",
        "1234567890123456789.2",
        "1e400",
        "-0",
        "0.10",
        "9" * 40,
    ]
    values = [*numbers, '[1.10,"a:2.50,",{"\\"":-1E-400},0,-7]']
    cases = {
        f'{{"other":":1.0}}", "customerId": {value} }}'.encode(): value
        for value in values
    }
    cases[b'{"x":0.5,"customerId":"~number~1:2.5"}'] = "~number~1:2.5"
    invalid = [
        b"01.5",
        b"1.",
        b".5",
        b"1.5e",
        b"1.5.5",
        b"{1.5:2}",
        b"-",
        b"1.5 2.5",
        b"-01",
    ]
    cases |= {b'{"x":0.5,"customerId":%b}' % value: None for value in invalid}
    assert {row["payload"]: row["customerid"] for row in decoded(spark, cases)} == cases


# JSON fragments that are randomly concatenated to fuzz the decoder.
JSON_FRAGMENTS = [
    '{"customerId":',
    '"x"',
    '{"customerId":"y"}',
    '"pair":',
    "null",
    *'{}[],: 1"\\',
]


@few_large_examples
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6),
        min_size=200,
        max_size=200,
    )
)
def test_validation_matches_strict_json_parser(spark, fragment_lists):
    def get_reject_reason(payload: bytes):
        try:
            value = json.loads(payload)
        except ValueError:
            return "malformed"
        if not isinstance(value, dict):
            return "malformed"
        return "no_id" if value.get("customerId") is None else None

    payloads = ["".join(fragments).encode() for fragments in fragment_lists]
    actual = [row["reject_reason"] for row in decoded(spark, payloads)]
    assert actual == list(map(get_reject_reason, payloads))


@few_large_examples
@given(st.lists(st.tuples(st.text(), st.none() | st.text()), min_size=30, max_size=30))
def test_encode_decode_round_trip(spark, pairs):
    rows = [(value, customer_id, value, None, value) for customer_id, value in pairs]
    encoded_df = encode_touchpoints(make_df(spark, rows, schemas.TOUCHPOINT))
    for row, decoded_row in zip(
        rows, collect_records(decode(encoded_df, schemas.TOUCHPOINT_KEYS)), strict=True
    ):
        payload, *values, reason = decoded_row.values()
        assert (tuple(values), reason) == (row, None)
        assert list(json.loads(payload).items()) == list(
            zip(schemas.TOUCHPOINT_KEYS, row)
        )
        assert len(payload.decode().splitlines()) == 1


def test_decode_handles_string_exceeding_default_parser_limit(spark):
    description = F.repeat(F.lit("x"), F.col("id").cast("int") + 21_000_000)
    payload = F.concat(
        F.lit('{"customerId":1,"description":"'), description, F.lit('"}')
    )
    events_df = spark.range(1).select(payload.cast("binary").alias("payload"))
    assert (
        decode(events_df, ["description"]).select(F.length("description")).first()[0]
        == 21_000_000
    )
