"""Speculative byte-pair encoding (BPE) with verification and an exact fallback.

Greedy longest match proposes tokens for all words at once. A token sequence is the correct encoding
if and only if every adjacent pair is the correct encoding of its own bytes (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). All pairs are validated in one batch, and only words
with an invalid pair fall back to merging in rank order.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from hazeline.llm.arrays import lengths_to_offsets, concat_ranges

# The vectorised path iterates once per token of the longest word, so words above this size are encoded individually.
_LONG_WORD_BYTES = 128

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A byte-level BPE vocabulary, built from each token id's bytes and (left, right, result) merges in rank order."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self._left, self._right, self._result = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left << 32 | self._right)
        self._born = np.full(len(tokens), -1)
        self._born[self._result] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge of tokens that were made before it"
            )

        byte_to_token = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        if len(byte_to_token) < 256:
            raise ValueError("every byte must have a token")
        self._byte_tokens = np.array([byte_to_token[byte] for byte in range(256)])
        self._edges, self._node_tokens = _build_trie(
            {tokens[token_id]: token_id for token_id in self._producible(tokens)}
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets`` in ``data``. Return token ids and per-word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        short_words = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        word_ids, tokens = self.propose(data, starts[short_words], lengths[short_words])

        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        needs_fallback = np.zeros(len(short_words), bool)
        needs_fallback[
            word_ids[pair_starts][
                ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
            ]
        ] = True
        is_verified = ~needs_fallback[word_ids]
        fallback_words = short_words[needs_fallback]
        merged_word_ids, merged_tokens = self.merge(
            data, starts[fallback_words], lengths[fallback_words]
        )

        parts = [
            (short_words[word_ids[is_verified]], tokens[is_verified]),
            (fallback_words[merged_word_ids], merged_tokens),
        ]
        for word_id in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            word_tokens = self._merge_long(
                data[offsets[word_id] : offsets[word_id + 1]]
            )
            parts.append((np.full(len(word_tokens), word_id), word_tokens))
        word_ids, tokens = _concat_in_word_order(parts)
        return tokens, lengths_to_offsets(np.bincount(word_ids, minlength=len(lengths)))

    def propose(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest matches as ordered (word ids, tokens). All words traverse the trie in lockstep."""
        word_ids, ends, matches = np.arange(len(starts)), starts + lengths, []
        pos, match_end, node, longest_match = (
            starts,
            starts,
            np.zeros_like(starts),
            np.zeros_like(starts),
        )
        while len(word_ids):
            node = np.where(
                pos < ends,
                self._edges.get_indexer(node << 8 | data.take(pos, mode="clip")) + 1,
                0,
            )
            is_token = self._node_tokens[node] >= 0
            is_match_done = node == 0
            longest_match, match_end = np.where(
                is_token, self._node_tokens[node], longest_match
            ), np.where(is_token, pos + 1, match_end)
            matches.append((word_ids[is_match_done], longest_match[is_match_done]))
            pos = np.where(is_match_done, match_end, pos + 1)
            active_idx = np.flatnonzero(~is_match_done | (pos < ends))
            word_ids, ends, pos, match_end, node, longest_match = (
                x[active_idx]
                for x in (word_ids, ends, pos, match_end, node, longest_match)
            )
        return _concat_in_word_order(matches)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        Merges on both sides of the boundary are undone in reverse rank order. A pair is invalid if, at any
        step, the two tokens at the boundary would have merged before either was consumed by its own side.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        rank_limit = _NO_RANK
        while len(pair_ids):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_ids[crosses_boundary]] = False
            latest_rank = np.maximum(self._born[left], self._born[right])
            active_idx = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            pair_ids = pair_ids[active_idx]
            left = left[active_idx]
            right = right[active_idx]
            latest_rank = latest_rank[active_idx]
            # Equal-rank merges apply left to right, so a boundary merge takes precedence over one on the right.
            split_right = self._born[right] == latest_rank
            rank_limit = latest_rank + split_right
            left = np.where(split_right, left, self._right[latest_rank])
            right = np.where(split_right, self._left[latest_rank], right)
        return is_compatible

    def merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exact encodings as ordered (word ids, tokens). Each pass applies every word's leftmost lowest-rank merge."""
        word_ids = np.repeat(np.arange(len(starts)), lengths)
        tokens = self._byte_tokens[data[concat_ranges(starts, lengths)]]
        ranks = np.zeros_like(tokens)
        stale_idx = np.arange(len(tokens))
        finished = []
        while len(tokens):
            is_word_end = np.append(word_ids[:-1] != word_ids[1:], True)
            ranks[stale_idx] = self._rank(
                tokens[stale_idx], tokens.take(stale_idx + 1, mode="clip")
            )
            ranks[is_word_end] = _NO_RANK
            word_starts = np.flatnonzero(np.roll(is_word_end, 1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), word_starts
            )
            can_merge = best_merges >> 32 != _NO_RANK
            keep_mask = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            pos = best_merges[can_merge] & 0xFFFFFFFF
            finished.append((word_ids[~keep_mask], tokens[~keep_mask]))

            tokens[pos], keep_mask[pos + 1] = self._result[ranks[pos]], False
            ranks[pos] = ranks[pos - 1] = -1
            word_ids = word_ids[keep_mask]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(ranks < 0)
        return _concat_in_word_order(finished)

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Return the exact encoding of a single word of any length, using a min-heap of candidate merges."""
        tokens = [*self._byte_tokens[word].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (rank := self._ranks.get((tokens[pos], tokens[next_pos[pos]])))
                is not None
            ):
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if self._ranks.get((tokens[pos], tokens[next_pos[pos]])) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._result[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in tokens if token is not None])

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(zip(self._left.tolist(), self._right.tolist()))
        }

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_RANK, rank)

    def _producible(self, tokens: Sequence[bytes]) -> list[int]:
        """Return the ids of tokens that encode to themselves. The others are unreachable, so they are never proposed."""
        lengths = np.array([len(token) for token in tokens])
        token_ids, encoded = self.merge(
            np.frombuffer(b"".join(tokens), np.uint8),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        return token_ids[token_ids == encoded].tolist()


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges (``node << 8 | byte``) and each node's token id or -1. Edge ``i`` leads to node ``i + 1``."""
    edges, node_to_token = {}, {}
    for token, token_id in token_to_id.items():
        node = 0
        for byte in token:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        node_to_token[node] = token_id
    return pd.Index(list(edges)), np.array(
        [node_to_token.get(node, -1) for node in range(len(edges) + 1)]
    )


def _concat_in_word_order(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate (word ids, tokens) chunks and sort by word id, preserving token order within each word."""
    word_ids, tokens = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], tokens[order]
