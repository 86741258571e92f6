"""Parse raw chat transcripts into turns and render them in a canonical format.

A hidden Markov model labels each non-blank line. State ``2 * r`` starts a turn with role ``r``, and
state ``2 * r + 1`` continues it. This weighs markers against turn order, so a quoted "Note:" does
not start a turn and speakers with unknown names are still assigned roles.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import lengths_to_offsets, parent_indices, to_list_array
from touchloom.llm.distribute import sum_over_batches
from touchloom.llm.markov import best_path_scores, viterbi
from touchloom.llm.texts import make_batch_udf, to_struct_array
from touchloom.llm.transcript_lines import FEATURE_SIZES, Lines

ROLES = ("system", "user", "assistant")

# The count matrix has one row per state: start count, transition counts, then emission counts.
_NUM_STATES = 2 * len(ROLES)
_SECTION_OFFSETS = lengths_to_offsets([1, _NUM_STATES, *FEATURE_SIZES])
_NEXT_STATE = _SECTION_OFFSETS[1]
_FEATURES = _SECTION_OFFSETS[2:-1]

# Prior pseudocounts, in lines. Rows are roles; columns are the next turn's role, or the Marker
# value on a turn's first line. The last row of _PRIOR_MARKERS applies to continuation lines.
_PRIOR_NEXT_ROLE = [[0.1, 3, 0.5], [0.05, 0.3, 3], [0.05, 3, 0.3]]
_PRIOR_MARKERS = [
    [10, 1e-6, 1e-6, 0.01, 0.01, 0.01, 0.01, 1e-6, 0.05],
    [1e-6, 7, 1e-6, 3, 0.01, 0.01, 0.01, 1e-6, 0.05],
    [1e-6, 1e-6, 7, 0.01, 3, 0.01, 0.01, 1e-6, 0.05],
    [0.001, 0.001, 0.001, 0.01, 0.01, 0.2, 0.2, 0.2, 10],
]


@dataclass(frozen=True)
class RoleModel:
    """An HMM of speaker roles, stored as start, transition and emission log probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0) -> "RoleModel":
        """Build a model from ``counts`` plus the prior pseudocounts."""
        start, *sections = np.hsplit(counts + _prior_counts(), _SECTION_OFFSETS[1:-1])
        with np.errstate(divide="ignore"):
            transitions, *emissions = (
                np.log(x / x.sum(axis=1, keepdims=True)) for x in sections
            )
            return cls(
                np.log(start[:, 0] / start.sum()), transitions, np.hstack(emissions).T
            )

    def turns(self, transcripts: pa.StringArray) -> Iterator[pa.Array]:
        """Split each transcript into turns using Viterbi decoding."""
        lines = Lines.of(transcripts)
        nonblank_idx, log_probs, offsets = self._evidence(lines)
        states = viterbi(self.start, self.transitions, log_probs, offsets)
        turn_starts = nonblank_idx[states % 2 == 0]
        roles = states[states % 2 == 0] // 2
        is_turn_start = np.zeros(len(lines.text), bool)
        is_turn_start[turn_starts] = True
        # Any lines between a transcript's end and the next turn are blank, so trimming drops them.
        turn_lines = to_list_array(
            pc.if_else(is_turn_start, lines.unmarked, lines.text),
            np.append(turn_starts, len(is_turn_start)),
        )
        text = pc.utf8_trim_whitespace(pc.binary_join(turn_lines, "\n"))
        turns = to_struct_array(role=pa.array(ROLES).take(roles), text=text)
        yield to_list_array(turns, np.searchsorted(turn_starts, lines.offsets))

    def passages(self, parts: pa.StructArray) -> Iterator[pa.Array]:
        """Compute each part's best path score for every pair of first and last states."""
        lines = Lines.within(parts.field("transcript"), parts.field("context"))
        scores = best_path_scores(self.transitions, *self._evidence(lines)[1:])
        yield to_list_array(scores.reshape(-1, _NUM_STATES**2))

    def ends(self, part_scores: pa.ListArray) -> Iterator[pa.Array]:
        """Find each part's boundary states by running Viterbi over its transcript's part scores."""
        log_probs = (
            part_scores.flatten().flatten().to_numpy().reshape(-1, _NUM_STATES**2)
        )
        offsets = lengths_to_offsets(part_scores.value_lengths().to_numpy())
        first, last = np.divmod(np.arange(_NUM_STATES**2), _NUM_STATES)
        state_pairs = viterbi(
            self.start[first], self.transitions[np.ix_(last, first)], log_probs, offsets
        )
        yield to_list_array(state_pairs, offsets)

    def pieces(self, parts: pa.StructArray) -> Iterator[pa.Array]:
        """Split each part into untrimmed turn segments, given the boundary states in ``ends``.

        Text before a part's first turn has a null role.
        """
        lines = Lines.within(parts.field("transcript"), parts.field("context"))
        nonblank_idx, log_probs, offsets = self._evidence(lines)
        nonempty_parts = np.flatnonzero(np.diff(offsets))
        boundary_states = np.divmod(
            parts.field("ends").take(nonempty_parts).to_numpy(), _NUM_STATES
        )
        for line_idx, state in zip(
            (offsets[nonempty_parts], offsets[nonempty_parts + 1] - 1), boundary_states
        ):
            log_probs[line_idx] += np.where(np.eye(_NUM_STATES)[state], 0, -np.inf)
        states = viterbi(np.zeros(_NUM_STATES), self.transitions, log_probs, offsets)
        roles = np.full(len(lines.text), len(ROLES))
        roles[nonblank_idx[states % 2 == 0]] = states[states % 2 == 0] // 2
        is_turn_start = roles < len(ROLES)
        segment_offsets = np.union1d(np.flatnonzero(is_turn_start), lines.offsets)
        text = pc.binary_join(
            to_list_array(
                pc.if_else(is_turn_start, lines.unmarked, lines.text), segment_offsets
            ),
            "\n",
        )
        segments = to_struct_array(
            role=pa.array([*ROLES, None]).take(roles[segment_offsets[:-1]]), text=text
        )
        yield to_list_array(segments, np.searchsorted(segment_offsets, lines.offsets))

    def _evidence(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, emission log probabilities and offsets of the non-blank lines."""
        nonblank_idx = np.flatnonzero(~lines.is_blank)
        emission_idx = lines.features[nonblank_idx] + _FEATURES - _FEATURES[0]
        return (
            nonblank_idx,
            self.emissions[emission_idx].sum(axis=1),
            np.searchsorted(nonblank_idx, lines.offsets),
        )


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. A turn renders as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def train_roles(labelled_df: DataFrame, in_parts: bool = False) -> RoleModel:
    """Train a model by counting states and features in ``transcript`` and ``line_roles``.

    ``line_roles`` has one value per line: the role if the line starts a turn, otherwise null. Lines
    before the first known role, null rows and roles not in ``ROLES`` are ignored. Duplicate rows
    are each counted, and empty input returns the prior model. With ``in_parts``, the input must
    come from ``transcript_parts.with_context`` and gives the same counts as the full transcripts.
    """
    shape = (_NUM_STATES, _SECTION_OFFSETS[-1])

    def accumulate_counts(batch: pa.RecordBatch, total: np.ndarray) -> None:
        texts = batch["transcript"]
        counts = total.reshape(shape)
        if in_parts:
            lines = Lines.within(texts, batch["context"])
            context_states = (
                pc.struct_field(batch["context"], "state").fill_null(-1).to_numpy()
            )
        else:
            lines = Lines.of(texts)
            context_states = np.full(len(batch), -1)
        states = _labelled_states(batch["line_roles"], lines.offsets, context_states)
        labelled_idx = np.flatnonzero(~lines.is_blank & (states >= 0))
        states = states[labelled_idx]
        row_idx = parent_indices(lines.offsets)[labelled_idx]
        prev_states = np.where(
            np.diff(row_idx, prepend=-1) > 0,
            context_states[row_idx],
            np.roll(states, 1),
        )
        has_prev = prev_states >= 0
        np.add.at(counts, (states[~has_prev], 0), 1.0)
        np.add.at(counts, (prev_states[has_prev], _NEXT_STATE + states[has_prev]), 1.0)
        np.add.at(
            counts, (states[:, None], lines.features[labelled_idx] + _FEATURES), 1.0
        )

    columns = ["transcript", "line_roles"] + ["context"] * in_parts
    counts = sum_over_batches(
        labelled_df.select(columns), np.prod(shape), accumulate_counts
    )
    return RoleModel.from_counts(counts.reshape(shape) * (_prior_counts() > 0))


def parse_transcripts(
    transcripts: DataFrame, model: RoleModel | None = None
) -> DataFrame:
    """Parse each full ``transcript`` into ``turns``, an array of ``role`` and ``text`` structs.

    Uses the prior model by default. Only markers and the whitespace around each turn are removed.
    A null or blank transcript has no turns, and ties between paths are broken in ``ROLES`` order.
    There is no shuffle, and all rows are kept, including duplicates. An existing ``turns`` column
    is replaced, and other columns pass through.
    """
    parse = (model or RoleModel.from_counts()).turns
    turns_udf = make_batch_udf(parse, "array<struct<role: string, text: string>>")
    return transcripts.withColumn("turns", turns_udf("transcript"))


def render_turns(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to ``turns``, adding ``rendered`` and ``assistant_spans`` columns.

    The spans define the loss mask: zero-based character offsets from the ``start`` of an assistant
    turn's text to the ``end`` of its closing delimiter. A space is inserted into any delimiter in
    the text to prevent turn injection. Null turns or texts are treated as empty, and a null role
    defaults to user. Existing output columns are replaced, and other columns pass through.
    """
    delimiter_pattern = "|".join(map(re.escape, (template.opening, template.closing)))

    def render_turn(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("user"))
        text = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")), f"(?={delimiter_pattern})(.)", "$1 "
        )
        opening = F.lit(template.opening)
        closing = F.lit(f"{template.closing}\n")
        return F.concat(opening, role, F.lit("\n"), text, closing)

    assistant_prefix = f"{template.opening}assistant\n"

    def accumulate_spans(acc: Column, rendered_turn: Column) -> Column:
        end = acc["end"] + F.length(rendered_turn)
        span = F.struct(
            (acc["end"] + len(assistant_prefix)).alias("start"), (end - 1).alias("end")
        )
        spans = F.when(
            rendered_turn.startswith(assistant_prefix),
            F.array_append(acc["spans"], span),
        )
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    rendered_turns = F.transform(F.coalesce("turns", F.array()), render_turn)
    acc_schema = "struct<end: long, spans: array<struct<start: long, end: long>>>"
    spans = F.aggregate(
        rendered_turns, F.struct(F.lit(0), F.array()).cast(acc_schema), accumulate_spans
    )["spans"]
    return chats.withColumns(
        {"rendered": F.array_join(rendered_turns, ""), "assistant_spans": spans}
    )


def _prior_counts() -> np.ndarray:
    """Build the prior pseudocount matrix.

    Zeros mark impossible events: starting mid-turn or continuing another role's turn.
    """
    counts = np.zeros((_NUM_STATES, _SECTION_OFFSETS[-1]))
    start, transitions, markers, *layout_sections = (
        counts[:, a:b] for a, b in pairwise(_SECTION_OFFSETS)
    )
    start[::2, 0] = [1, 3, 0.5]
    transitions[:, ::2] = np.repeat(_PRIOR_NEXT_ROLE, 2, axis=0)
    transitions[:, 1::2] = 6 * np.repeat(np.eye(len(ROLES)), 2, axis=0)
    markers[::2], markers[1::2] = _PRIOR_MARKERS[:-1], _PRIOR_MARKERS[-1]
    for section in layout_sections:
        section[:] = 5
    return counts


def _labelled_states(
    line_roles: pa.ListArray, offsets: np.ndarray, context_states: np.ndarray
) -> np.ndarray:
    """Derive each line's HMM state from the labels. Unknown states are negative."""
    labels = line_roles.flatten()
    transcript_idx = line_roles.value_parent_indices().to_numpy()
    line_idx = (
        offsets[transcript_idx]
        + np.arange(len(labels))
        - np.searchsorted(transcript_idx, transcript_idx)
    )
    is_valid = labels.is_valid().to_numpy(zero_copy_only=False) & (
        line_idx < offsets[transcript_idx + 1]
    )
    roles = np.full(offsets[-1], -1)
    is_turn_start = np.zeros(offsets[-1], bool)
    roles[offsets[:-1]] = context_states // 2
    roles[line_idx[is_valid]] = (
        pc.index_in(labels, pa.array(ROLES)).fill_null(-1).to_numpy()[is_valid]
    )
    is_turn_start[line_idx[is_valid]] = True
    has_role = is_turn_start.copy()
    has_role[offsets[:-1]] = True
    return 2 * roles[has_role][np.cumsum(has_role) - 1] + ~is_turn_start
