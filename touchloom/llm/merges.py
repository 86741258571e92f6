"""Speculative byte-pair encoding (BPE): propose tokens, validate them, and merge only on failure.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent pair
re-encodes to itself. A proposal can therefore be validated without running the merges.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from touchloom.llm.arrays import parent_indices, concat_ranges, run_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Vectorized merging takes one iteration per distinct merge in a word, too slow above this length.
_LONG_WORD_THRESHOLD = 1000


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` in rank order, for a vocabulary of ``size`` ids.

    Methods process batches of words, passed as a flat array of *symbols* (the base ids listed in
    ``alphabet``, which no merge produces) and word offsets. Words must be non-empty.
    """

    def __init__(
        self, size: int, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        self._size = size
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left * size + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(size, -1)
        self._made_at[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Every token must be made by one merge, and before it is used"
            )

        # Exclude tokens that do not re-encode to themselves, as they are never valid proposals.
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        reachable_mask = self._stay_apart(self._left, self._right, ranks)
        for (left, right, merged), reachable in zip(merges, reachable_mask.tolist()):
            if reachable and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._trie_edges, self._trie_tokens = _build_trie(token_symbols, size)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return the flat token ids with per-word offsets."""
        token_at = self.propose(symbols, offsets)
        starts = np.flatnonzero(token_at >= 0)
        tokens = token_at[starts]
        word_ids = parent_indices(offsets)[starts]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.unique(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        )

        is_long = np.diff(offsets)[failed] > _LONG_WORD_THRESHOLD
        if is_long.any():
            ranks = dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            for word_slice in map(
                slice, offsets[failed[is_long]], offsets[failed[is_long] + 1]
            ):
                token_at[word_slice] = self._merge_by_heap(
                    symbols[word_slice].tolist(), ranks
                )
        failed = failed[~is_long]
        lengths = np.diff(offsets)[failed]
        failed_positions = concat_ranges(offsets[failed], lengths)
        token_at[failed_positions] = self.merge(
            symbols[failed_positions], np.repeat(failed, lengths)
        )
        starts = np.flatnonzero(token_at >= 0)
        return token_at[starts], np.searchsorted(starts, offsets)

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match; return the token starting at each position, or -1."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = start + 1
        node, depth = np.zeros(len(symbols), np.int64), 0
        while len(start):
            node = (
                self._trie_edges.get_indexer(node * self._size + symbols[start + depth])
                + 1
            )
            depth += 1
            token = self._trie_tokens[node]
            matched = start[token >= 0]
            longest_match[matched], match_end[matched] = (
                token[token >= 0],
                matched + depth,
            )
            is_active = (node > 0) & (start + depth < word_end[start])
            start, node = start[is_active], node[is_active]

        token_at = np.full(len(symbols), -1)
        start = offsets[:-1]
        while len(start):
            token_at[start] = longest_match[start]
            start = match_end[start][match_end[start] < word_end[start]]
        return token_at

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the text of each token pair re-encodes to the same pair."""
        return self._stay_apart(left, right, np.full(len(left), _NO_MERGE_RANK))

    def merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE merging; return the token starting at each position, or -1.

        Each iteration merges all occurrences of the lowest-rank pair in every unfinished word.
        """
        token_at = symbols.copy()
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        ranks = np.full(len(symbols), _NO_MERGE_RANK)
        stale = positions[:-1]
        while len(tokens):
            stale = stale[(stale >= 0) & (stale < len(tokens) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self._rank(tokens[stale], tokens[stale + 1])
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < _NO_MERGE_RANK
            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            # For overlapping pairs, as in "aaaa", merge every other pair starting from the left.
            run_lengths = np.diff(run_offsets(to_merge - np.arange(len(to_merge))))
            to_merge = to_merge[concat_ranges(0, run_lengths) % 2 == 0]

            tokens[to_merge] = token_at[positions[to_merge]] = self._merged[
                ranks[to_merge]
            ]
            (
                token_at[positions[to_merge + 1]],
                is_active[to_merge + 1],
                ranks[to_merge],
            ) = (-1, False, _NO_MERGE_RANK)
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            ranks = ranks[active]
            word_ids = word_ids[active]
            positions = positions[active]
            to_merge = np.searchsorted(active, to_merge)
            stale = np.concatenate([to_merge - 1, to_merge])
        return token_at

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Compute the same result as :meth:`merge` for a single word, in ``O(n log n)`` time."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def rank_at(left: int) -> int | None:
            is_pair = left >= 0 and tokens[left] >= 0 and next_pos[left] < end
            return (
                ranks.get(tokens[left] * self._size + tokens[next_pos[left]])
                if is_pair
                else None
            )

        def push_pairs(*positions: int) -> None:
            for left in positions:
                if (rank := rank_at(left)) is not None:
                    heapq.heappush(heap, (rank, left))

        push_pairs(*range(end))
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) == rank:
                tokens[left], tokens[next_pos[left]] = int(self._merged[rank]), -1
                next_pos[left] = next_pos[next_pos[left]]
                prev_pos[next_pos[left]] = left
                push_pairs(prev_pos[left], left)
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per token pair, that no merge with rank below ``rank_limit`` crosses the boundary.

        The merges that produced the tokens are undone in reverse order. This visits every pair of
        subtokens that was ever adjacent at the boundary, along with the rank that replaced it.
        """
        is_intact, pair_ids = np.ones(len(left), bool), np.arange(len(left))
        while len(pair_ids):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_intact[pair_ids[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            is_active = ~crosses_boundary & (last_rank >= 0)
            pair_ids, left, right, last_rank = (
                x[is_active] for x in (pair_ids, left, right, last_rank)
            )
            # Equal-rank merges apply left to right, so the boundary pair precedes the right token.
            undo_right = self._made_at[right] == last_rank
            left = np.where(undo_right, left, self._right[last_rank])
            right = np.where(undo_right, self._left[last_rank], right)
            rank_limit = last_rank + undo_right
        return is_intact


def _build_trie(
    token_symbols: dict[int, tuple[int, ...]], size: int
) -> tuple[pd.Index, np.ndarray]:
    """Build a trie and return its edges, keyed by ``node * size + symbol``, and each node's token
    or -1. Edge ``i`` leads to node ``i + 1``, and the root is node 0."""
    edges, terminal_nodes = {}, []
    for symbols in token_symbols.values():
        node = 0
        for symbol in symbols:
            node = edges.setdefault(node * size + symbol, len(edges) + 1)
        terminal_nodes.append(node)
    tokens = np.full(len(edges) + 1, -1)
    tokens[terminal_nodes] = list(token_symbols)
    return pd.Index(np.fromiter(edges, np.int64)), tokens
