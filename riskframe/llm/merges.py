"""Vectorized byte-pair encoding (BPE) of a batch of words, using speculation and verification.

A token sequence is the encoding of a word if and only if every adjacent pair is compatible, meaning that its
concatenated text encodes as those same two tokens. Tokens are therefore proposed by greedy longest match, all adjacent
pairs are verified with array operations, and only the words that fail fall back to pairwise merging.

Words are passed as a flat array of single-byte token ids. During encoding, each position holds the token that starts
there, or ``_MERGED_SENTINEL`` if it is covered by a token that starts earlier.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from riskframe.llm.texts import sizes_to_offsets, offsets_to_group_ids, concat_ranges

_MERGED_SENTINEL = -1
_NO_MERGE_RANK = 2**31 - 1
# Longer words are merged individually, as they would be stragglers in the vectorized loops.
_LONG_WORD_LENGTH = 64


class MergeTable:
    """BPE merge rules as (left, right, merged) token ids in rank order, for a vocabulary of ``size`` ids."""

    def __init__(self, merges: np.ndarray, size: int):
        left_ids, right_ids, self._results = merges.T
        self._size = size
        self._pairs = pd.Index(left_ids * size + right_ids)
        self._left = np.arange(size)
        self._right = np.arange(size)
        self._born = np.full(size, -1)
        self._left[self._results], self._right[self._results] = left_ids, right_ids
        self._born[self._results] = ranks = np.arange(len(merges))
        if (
            (self._born[self._results] != ranks)
            | (np.maximum(self._born[left_ids], self._born[right_ids]) >= ranks)
        ).any():
            raise ValueError("every token must come from one merge of earlier tokens")
        self._edges, self._token_of_node = self._trie(merges)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` and return the tokens and each word's token offsets."""
        token_buffer = np.full(len(symbols), _MERGED_SENTINEL)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_short = (sizes > 0) & (sizes <= _LONG_WORD_LENGTH)
        self._propose(symbols, starts[is_short], sizes[is_short], token_buffer)

        positions = np.flatnonzero(token_buffer != _MERGED_SENTINEL)
        tokens = token_buffer[positions]
        word_ids = offsets_to_group_ids(offsets)[positions]
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_ids = np.unique(
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )
        self._merge_together(
            symbols, starts[failed_ids], sizes[failed_ids], token_buffer
        )
        for word_id in np.flatnonzero(sizes > _LONG_WORD_LENGTH):
            span = slice(*offsets[word_id : word_id + 2])
            token_buffer[span] = self._merge_alone(symbols[span].tolist())
        return (
            token_buffer[token_buffer != _MERGED_SENTINEL],
            sizes_to_offsets(token_buffer != _MERGED_SENTINEL)[offsets],
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge with a rank below ``rank_limit`` would cross.

        The merges that built both tokens are undone in reverse order. At each step, the two subtokens at the boundary
        must not have a merge that would apply before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        limit = rank_limit
        while len(pending):
            would_merge = self._ranks(left, right) < limit
            is_compatible[pending[would_merge]] = False
            is_pending = ~would_merge & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            undo_left = self._born[left] > self._born[right]
            limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _trie(self, merges: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens whose text encodes back to the same token. Edge ``i`` leads to node ``i + 1``."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._born < 0).tolist()
        }
        for left, right, token in merges[
            self.compatible(merges[:, 0], merges[:, 1], np.arange(len(merges)))
        ].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        node_to_token = np.full(len(edges) + 1, _MERGED_SENTINEL)
        node_to_token[terminal_nodes] = list(token_symbols)
        return pd.Index(list(edges)), node_to_token

    def _propose(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        token_buffer: np.ndarray,
    ) -> None:
        """Fill ``token_buffer`` by greedy longest match in the trie, one token per unfinished word per iteration."""
        ends = starts + sizes
        while len(starts):
            active = np.arange(len(starts))
            nodes = 0
            positions = starts
            match_ends = starts.copy()
            while len(active):
                nodes = (
                    self._edges.get_indexer(nodes * self._size + symbols[positions]) + 1
                )
                positions = positions + 1
                matched = np.flatnonzero(self._token_of_node[nodes] != _MERGED_SENTINEL)
                token_buffer[starts[active[matched]]] = self._token_of_node[
                    nodes[matched]
                ]
                match_ends[active[matched]] = positions[matched]
                remaining = np.flatnonzero((nodes > 0) & (positions < ends[active]))
                active = active[remaining]
                nodes = nodes[remaining]
                positions = positions[remaining]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        token_buffer: np.ndarray,
    ) -> None:
        """Fill ``token_buffer`` by vectorized BPE, applying the lowest-rank merge of each unfinished word per iteration."""
        positions = concat_ranges(starts, sizes)
        token_buffer[positions] = symbols[positions]
        while len(sizes):
            tokens = token_buffer[positions]
            offsets = sizes_to_offsets(sizes)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1])
                & 0xFFFFFFFF
            )
            has_merge = ranks[best] != _NO_MERGE_RANK
            best = best[has_merge]
            keep_mask = np.repeat(has_merge, sizes)
            (
                token_buffer[positions[best]],
                token_buffer[positions[best + 1]],
                keep_mask[best + 1],
            ) = (self._results[ranks[best]], _MERGED_SENTINEL, False)
            positions = positions[keep_mask]
            sizes = sizes[has_merge] - 1

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Apply BPE to a single word, using a heap and a linked list to avoid quadratic time on very long words."""
        length = len(tokens)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        ranks = [_NO_MERGE_RANK] * length
        heap = []

        def update_pair_rank(left: int) -> None:
            ranks[left] = _NO_MERGE_RANK
            if (
                next_pos[left] < length
                and (pair := tokens[left] * self._size + tokens[next_pos[left]])
                in self._pairs
            ):
                ranks[left] = self._pairs.get_loc(pair)
                heapq.heappush(heap, (ranks[left], left))

        for pos in range(length):
            update_pair_rank(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                right = next_pos[pos]
                tokens[pos], tokens[right], ranks[right] = (
                    self._results.item(rank),
                    _MERGED_SENTINEL,
                    _NO_MERGE_RANK,
                )
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                update_pair_rank(pos)
                if pos:
                    update_pair_rank(prev_pos[pos])
        return tokens
