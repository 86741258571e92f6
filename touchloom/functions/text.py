"""Text cleaning, id normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag runs from '<' to the next '>' on the same line.
_TAG_PATTERN = r"<[^>\n]*+>"

# The tag pattern rescans a line for every unclosed '<', which takes quadratic time. For long texts,
# a slower second branch consumes the rest of the line, and the replacement restores it.
_TAG_OR_UNCLOSED_PATTERN = rf"{_TAG_PATTERN}|(<[^>\n]*+)"
LONG_TEXT_BYTES = 4096

# Tokens are delimited by space, tab, CR or LF. Summary length is measured in these tokens.
TOKEN_PATTERN = r"[^ \t\r\n]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_tags(html: Column | str) -> Column:
    """Remove every single-line ``<...>`` tag; null becomes ''.

    No separator is inserted. Entities, style rules and unclosed tags are preserved.
    """
    is_long = F.octet_length(html) > LONG_TEXT_BYTES
    stripped_long = F.regexp_replace(html, _TAG_OR_UNCLOSED_PATTERN, "$1")
    return null_to_empty(
        F.when(is_long, stripped_long).otherwise(
            F.regexp_replace(html, _TAG_PATTERN, "")
        )
    )


def count_stripped_tags(html: Column | str, stripped: Column | str) -> Column:
    """Count the tags removed by :func:`strip_tags`, each of which contains exactly one '>'."""

    def count_closing_brackets(text: Column | str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(">")))

    return count_closing_brackets(null_to_empty(html)) - count_closing_brackets(
        stripped
    )


def canonical_id(guid: Column | str) -> Column:
    """Normalize a GUID to the format used in events: lowercase, without braces."""
    return F.lower(F.translate(guid, "{}", ""))


def count_tokens(text: Column | str) -> Column:
    """Count whitespace-separated tokens, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(TOKEN_PATTERN))


def find_words(text: Column | str, min_length: int = 1, digits: bool = False) -> Column:
    """Extract words of Unicode letters (and optionally decimal ``digits``), preserving case."""
    char_class = r"[\p{L}\p{Nd}]" if digits else r"\p{L}"
    return F.regexp_extract_all(text, F.lit(f"{char_class}{{{min_length},}}"), 0)


def split_into_chunks(text: Column, max_chars: int) -> Column:
    """Split text into an array of chunks of ``max_chars`` code points; the last may be shorter."""
    starts = F.sequence(F.lit(1), F.length(text), F.lit(max_chars))
    chunks = F.transform(starts, lambda start: F.substring(text, start, max_chars))
    return F.when(F.length(text) <= max_chars, F.array(text)).otherwise(chunks)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of string or numeric columns. Null and '' hash differently."""
    length_prefixed = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in columns
    )
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))
