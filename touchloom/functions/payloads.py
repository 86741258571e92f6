"""Strict JSON encoding and decoding of event payloads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}
JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# A float here is any numeric literal with a decimal point or an exponent, or -0.
_MAY_CONTAIN_FLOAT = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_UP_TO_NEXT_FLOAT = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:-?[1-9]\d*+|0)(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)
_NUMBER_MARKER = "~number~"


def encode_payload(keys: Sequence[str], compact: bool = False) -> Column:
    """Encode a single-line JSON object, reading each key from the column with its lowercase name.

    The output is ASCII by default. With ``compact``, it is UTF-8 with only the required escapes.
    """
    record = F.struct(*(F.col(key.lower()).alias(key) for key in keys))
    options = JSON_WRITE_OPTIONS | {
        "writeNonAsciiCharacterAsCodePoint": str(not compact)
    }
    return F.to_json(record, options).cast("binary")


def parse_json_object(text: Column, keys: Sequence[str] = ()) -> Column:
    """Parse top-level ``keys`` into a struct of strings; null unless the text is one JSON object.

    Non-string values are returned as compact JSON, with numeric literals preserved exactly.
    """
    if not keys:
        return _parse_with_sentinels(text, keys)

    def restore_numbers(record: Column) -> Column:
        values = (_unquote_numbers(record[key], text).alias(key) for key in keys)
        return F.when(record.isNotNull(), F.struct(*values))

    return _evaluate_once(
        _parse_with_sentinels(_quote_numbers(text), keys), restore_numbers
    )


def parse_ignoring_key_case(text: Column, keys: Sequence[str]) -> Column:
    """Parse like :func:`parse_json_object`, using the last matching key and ignoring ASCII case."""
    parsed = F.from_json(_quote_numbers(text), "map<string, string>", JSON_READ_OPTIONS)

    def last_value(entries: Column, key: str) -> Column:
        matches = F.filter(entries, lambda entry: entry["key"].rlike(rf"(?i)\A{key}\z"))
        return _unquote_numbers(
            F.try_element_at(matches, F.lit(-1))["value"], text
        ).alias(key)

    record = _evaluate_once(
        F.map_entries(parsed),
        lambda entries: F.struct(*(last_value(entries, k) for k in keys)),
    )
    return F.when(parse_json_object(text).isNotNull(), record)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _quote_numbers(text: Column) -> Column:
    """Quote floats and tag them with the text's hash, so Spark does not convert them to doubles."""
    replacement = F.concat(
        F.lit(f'$1"{_NUMBER_MARKER}'), F.xxhash64(text), F.lit(':$2"')
    )
    quoted_text = F.regexp_replace(text, F.lit(_UP_TO_NEXT_FLOAT), replacement)
    return F.when(text.rlike(_MAY_CONTAIN_FLOAT), quoted_text).otherwise(text)


def _unquote_numbers(value: Column, text: Column) -> Column:
    pattern = F.concat(
        F.lit(f'"?{_NUMBER_MARKER}'), F.xxhash64(text), F.lit(r':([-+.eE\d]+)"?')
    )
    return F.when(
        value.contains(_NUMBER_MARKER), F.regexp_replace(value, pattern, "$1")
    ).otherwise(value)


def _parse_with_sentinels(text: Column, keys: Sequence[str]) -> Column:
    """Parse one JSON object, rejecting the trailing content that ``from_json`` would ignore.

    The text is wrapped in an array between two sentinel objects. Each sentinel holds the text's
    hash, so the input cannot forge one. The second sentinel is at the expected index only if
    nothing follows the object.
    """
    fields = ", ".join(f"{key}: string" for key in (*keys, "_seal"))
    schema = f"list array<struct<{fields}>>, damaged string"
    options = {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": "damaged"}

    def parse(text: Column) -> Column:
        text_hash = F.xxhash64(text).cast("string")
        sentinel = F.concat(F.lit('{"_seal":"'), text_hash, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"list":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def unwrap_if_valid(parsed: Column) -> Column:
            first, record, last = (
                F.get(parsed["list"], position) for position in range(3)
            )
            sentinels_match = (first["_seal"] == text_hash) & (
                last["_seal"] == first["_seal"]
            )
            return F.when(parsed["damaged"].isNull() & sentinels_match, record)

        return _evaluate_once(F.from_json(wrapped, schema, options), unwrap_if_valid)

    return _evaluate_once(text, parse)
