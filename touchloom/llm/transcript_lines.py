"""Split chat transcripts into lines and extract each line's speaker marker and layout features."""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)


class Marker(IntEnum):
    """A line's speaker marker type. Names with no known role are ranked by first appearance."""

    SYSTEM = 0
    USER = 1
    ASSISTANT = 2
    FIRST_NAME = 3
    SECOND_NAME = 4
    LATER_NAME = 5
    OTHER_STYLE = 6
    IN_CODE = 7
    NONE = 8


# Speaker names that map directly to a role.
_KNOWN_SPEAKERS = {
    **dict.fromkeys(["system", "developer", "instructions"], Marker.SYSTEM),
    **dict.fromkeys(
        ["user", "human", "customer", "caller", "question", "q"], Marker.USER
    ),
    **dict.fromkeys(
        ["assistant", "ai", "bot", "model", "agent", "answer", "a"], Marker.ASSISTANT
    ),
}

# An optional timestamp, then "Name:", "**Name:**", "[Name]", "<Name>", "<|name|>" or "### Name".
_MARKER_PATTERN = (
    r"^(?P<before>(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:#{1,4} |\*\*|\[|<\|?)?)"
    r"(?P<name>\pL[\pL\d_.'-]*(?: [\pL\d][\pL\d_.'-]*){0,2})"
    r"(?P<after>:\*\* ?|\*\*: ?|\]:? ?|\|?> ?|: |:$|$)(?P<rest>.*)"
)
_LENGTH_BIN_EDGES = [1, 20, 80, 200]
_END_PUNCTUATION = pa.array([".", "?", "!", ":"])

# Cardinality of each feature: marker, preceding blank line, length bin and last character.
FEATURE_SIZES = (len(Marker), 2, len(_LENGTH_BIN_EDGES) + 1, len(_END_PUNCTUATION) + 1)


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of transcripts. Transcript ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``unmarked`` holds the lines with speaker markers removed. ``features`` has one row per line.
    """

    text: pa.StringArray
    unmarked: pa.StringArray
    offsets: np.ndarray
    is_blank: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, transcripts: pa.StringArray) -> "Lines":
        """Split transcripts on LF or CRLF, treating null as a single blank line."""
        line_lists = pc.split_pattern_regex(transcripts.fill_null(""), r"\r?\n")
        text = line_lists.flatten()
        offsets = line_lists.offsets.to_numpy()
        matches = pc.extract_regex(text, _MARKER_PATTERN)
        markers = _classify_markers(text, offsets, *matches.flatten()[:3])
        unmarked = pc.if_else(markers < Marker.IN_CODE, matches.field("rest"), text)
        content = pc.utf8_trim_whitespace(unmarked)
        lengths = pc.utf8_length(content).to_numpy()
        is_blank = (lengths == 0) & (markers == Marker.NONE)
        follows_blank = np.roll(is_blank, 1)
        follows_blank[offsets[:-1]] = True
        punct_idx = pc.index_in(pc.utf8_slice_codeunits(content, -1), _END_PUNCTUATION)
        layout = (
            follows_blank,
            np.digitize(lengths, _LENGTH_BIN_EDGES),
            punct_idx.fill_null(len(_END_PUNCTUATION)),
        )
        return cls(
            text, unmarked, offsets, is_blank, np.column_stack([markers, *layout])
        )

    @classmethod
    def within(cls, parts: pa.StringArray, contexts: pa.StructArray) -> "Lines":
        """Split parts into lines, computing features with their ``before``/``after`` context."""
        before, after = (
            pc.struct_field(contexts, x).fill_null("") for x in ("before", "after")
        )
        padded = cls.of(
            pc.binary_join_element_wise(before, parts.fill_null(""), after, "")
        )
        num_before, num_after = (
            pc.count_substring(lines, "\n").to_numpy() for lines in (before, after)
        )
        counts = np.diff(padded.offsets) - num_before - num_after
        line_idx = concat_ranges(padded.offsets[:-1] + num_before, counts)
        text = padded.text.take(line_idx)
        unmarked = padded.unmarked.take(line_idx)
        return cls(
            text,
            unmarked,
            lengths_to_offsets(counts),
            padded.is_blank[line_idx],
            padded.features[line_idx],
        )

    def deciding_markers(self) -> pa.StringArray:
        """Return the markers that determine each transcript's marker style and speaker order.

        For each style, keep the first two distinct names per role and the first two with no known
        role. Each transcript's markers are returned as one string, with one marker per line.
        """
        groups = pc.extract_regex(self.text, _MARKER_PATTERN).flatten()[:3]
        line_idx = np.flatnonzero(self.features[:, 0] < Marker.IN_CODE)
        speakers = _get_marked_lines(
            line_idx, parent_indices(self.offsets), *groups
        ).drop_duplicates(["of", "style", "name"])
        role = speakers["name"].map(_KNOWN_SPEAKERS).astype(float).fillna(-1)
        line_idx = speakers["line"][
            speakers.groupby(["of", "style", role]).cumcount() < 2
        ].to_numpy()
        markers = pc.binary_join_element_wise(*groups, "\n", "").take(line_idx)
        return pc.binary_join(
            to_list_array(markers, np.searchsorted(line_idx, self.offsets)), ""
        )


def _classify_markers(
    text: pa.Array,
    offsets: np.ndarray,
    prefix: pa.Array,
    name: pa.Array,
    suffix: pa.Array,
) -> np.ndarray:
    """Classify each line's marker. A transcript's first marker outside code sets its style."""
    transcript_idx = parent_indices(offsets)
    fence_counts = np.cumsum(pc.starts_with(text, "```").to_numpy(zero_copy_only=False))
    in_code = (
        fence_counts - np.append(0, fence_counts)[offsets[:-1]][transcript_idx]
    ) % 2 == 1
    in_code &= fence_counts < fence_counts[offsets[1:] - 1][transcript_idx]
    is_delimited = pc.or_(pc.not_equal(suffix, ""), pc.ends_with(prefix, "# "))
    is_marked = is_delimited.fill_null(False).to_numpy(zero_copy_only=False)
    markers = np.select(
        [~is_marked, in_code], [Marker.NONE, Marker.IN_CODE], Marker.OTHER_STYLE
    )

    marked_lines = _get_marked_lines(
        np.flatnonzero(is_marked & ~in_code), transcript_idx, prefix, name, suffix
    )
    marked_lines = marked_lines[
        marked_lines["style"] == marked_lines.groupby("of")["style"].transform("first")
    ]
    markers[marked_lines["line"]] = _classify_speakers(marked_lines)
    return markers


def _get_marked_lines(
    line_idx: np.ndarray,
    transcript_idx: np.ndarray,
    prefix: pa.Array,
    name: pa.Array,
    suffix: pa.Array,
) -> pd.DataFrame:
    normalized_prefix = pc.replace_substring_regex(prefix.take(line_idx), r"\d+", "0")
    style = pc.binary_join_element_wise(
        normalized_prefix, pc.utf8_rtrim_whitespace(suffix.take(line_idx)), " "
    )
    names = pc.utf8_lower(name.take(line_idx))
    marked_lines = pa.table(
        {
            "line": line_idx,
            "of": transcript_idx[line_idx],
            "style": style,
            "name": names,
        }
    )
    return marked_lines.to_pandas()


def _classify_speakers(marked_lines: pd.DataFrame) -> np.ndarray:
    """Classify speakers by known name, falling back to order of appearance.

    The order is ignored if a known name already has the role it would imply.
    """
    known_roles = marked_lines["name"].map(_KNOWN_SPEAKERS).astype(float)
    speakers = marked_lines.loc[
        known_roles != Marker.SYSTEM, ["of", "name"]
    ].drop_duplicates()
    speakers["place"] = speakers.groupby("of").cumcount()
    rank = marked_lines.merge(speakers, "left", ["of", "name"])["place"].to_numpy(float)
    has_user, has_assistant = (
        marked_lines["of"].isin(marked_lines["of"][known_roles == role])
        for role in (Marker.USER, Marker.ASSISTANT)
    )
    conditions = [
        known_roles.notna(),
        (rank == 0) & ~has_user,
        (rank == 1) & ~has_assistant,
    ]
    return np.select(
        conditions,
        [known_roles, Marker.FIRST_NAME, Marker.SECOND_NAME],
        Marker.LATER_NAME,
    )
