"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding the pair's
bytes in isolation returns the same pair. Each prefix therefore has exactly one possible last token: the
suffix match that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
enumerates the suffix matches, and the running time is linear in the input length.
"""

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import to_bytes_and_offsets

# Symbols 0 to 255 are bytes. Vocabularies with end-of-word markers use 256 to 511 for a word's last byte.
_NUM_BYTE_VALUES = 256
_NUM_SYMBOLS = 512
_NO_MERGE_RANK = 2**31 - 1
# Vectorization is only worth its overhead while at least this many pieces are active.
_MIN_VECTOR_LANES = 64
_PAIR_CACHE_SIZE = 100_000


class SuffixAutomaton:
    """Aho-Corasick automaton that finds the tokens ending at a position.

    `longest[state]` is the longest match, and `shorter[token]` links each match to the next shorter one.
    """

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]]):
        self.edges: dict[int, int] = {}
        self.longest = [-1]
        children: list[list[tuple[int, int]]] = [[]]
        for token, symbols in token_symbols.items():
            state = 0
            for symbol in symbols:
                parent, state = state, self.edges.setdefault(
                    state * _NUM_SYMBOLS + symbol, len(children)
                )
                if state == len(children):
                    children[parent].append((symbol, state))
                    children.append([])
                    self.longest.append(-1)
            self.longest[state] = token
        self.fallback = [0] * len(children)
        self.shorter = [-1] * (max(token_symbols) + 1)
        queue = deque(state for _, state in children[0])
        while queue:
            parent = queue.popleft()
            for symbol, state in children[parent]:
                suffix = self.fallback[state] = self.step(self.fallback[parent], symbol)
                if self.longest[state] < 0:
                    self.longest[state] = self.longest[suffix]
                else:
                    self.shorter[self.longest[state]] = self.longest[suffix]
                queue.append(state)

    def step(self, state: int, symbol: int) -> int:
        while (next_state := self.edges.get(state * _NUM_SYMBOLS + symbol)) is None:
            state = self.fallback[state]
        return next_state


class MergeTable:
    """Lookup tables for the tokens a list of BPE merges can produce, with a pair compatibility check.

    `alphabet` maps each symbol to its token id. `merges` lists (left, right, merged) token ids in priority order.
    """

    def __init__(
        self,
        alphabet: Sequence[int],
        merges: Iterable[tuple[int, int, int]],
        vocabulary_size: int,
    ):
        self.symbol_shifts = range(0, len(alphabet), _NUM_BYTE_VALUES)
        # Reserve an extra id as a start-of-input sentinel that never merges.
        self.start = vocabulary_size
        self.size = vocabulary_size + 1
        self.made_at = [-1] * self.size
        self.halves = [(token, token) for token in range(self.size)]
        self.rank: dict[int, int] = {}
        token_symbols = {token: (symbol,) for symbol, token in enumerate(alphabet)}
        used_tokens = set()
        for rank, (left, right, merged) in enumerate(merges):
            if merged in used_tokens:
                raise ValueError(
                    "every token must be made before the merges that use it"
                )
            used_tokens.update((left, right))
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right)
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                self.halves[merged] = left, right
                self.rank[left * self.size + right] = self.made_at[merged] = rank
        self.length = [len(token_symbols.get(token, ())) for token in range(self.size)]
        self.automaton = SuffixAutomaton(token_symbols)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Undoes their merges in reverse order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = _NO_MERGE_RANK
        while self.rank.get(left * self.size + right, _NO_MERGE_RANK) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.halves[left][1]
            elif self.made_at[right] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie with this one.
                rank_limit = self.made_at[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


class PrefixSolver:
    """Solves the dynamic program for a batch of non-empty pieces, one byte position at a time."""

    def __init__(self, table: MergeTable):
        automaton = table.automaton
        self._table = table
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(table.compatible)
        self._moves = pd.Index(list(automaton.edges))
        self._targets = np.array([*automaton.edges.values(), -1])
        self._pairs = pd.Index(list(table.rank), "int64")
        self._ranks = np.array([*table.rank.values(), _NO_MERGE_RANK])
        self._longest = np.array(automaton.longest)
        self._shorter = np.array(automaton.shorter)
        self._fallback = np.array(automaton.fallback)
        self._length = np.array(table.length)
        self._made_at = np.array(table.made_at)
        self._halves = np.array(table.halves).T.copy()

    def encode(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's token ids by backtracking from its last token."""
        _, offsets = to_bytes_and_offsets(pieces)
        last_tokens, terminal_tokens = self._last_tokens(pieces)
        starts, positions = offsets[:-1], offsets[1:] - 1
        last_tokens[positions] = terminal_tokens[positions]
        is_token_end = np.zeros(len(last_tokens), bool)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._length[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        token_ends = np.flatnonzero(is_token_end)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets), last_tokens[token_ends]
        )

    def prefix_counts(self, pieces: pa.Array) -> np.ndarray:
        """Return, for every byte, the token count its piece would have if it ended there."""
        _, offsets = to_bytes_and_offsets(pieces)
        last_tokens, terminal_tokens = self._last_tokens(pieces)
        positions = np.arange(len(last_tokens))
        starts = np.repeat(offsets[:-1], np.diff(offsets))

        def get_backpointers(tokens: np.ndarray) -> np.ndarray:
            prev_positions = positions - self._length[tokens]
            return np.where(prev_positions < starts, -1, prev_positions)

        # The count is the backpointer chain length, computed by pointer doubling. Index -1 terminates a chain.
        counts = np.append(np.ones(len(last_tokens), np.int32), np.int32(0))
        pointers = np.append(get_backpointers(last_tokens), -1)
        while pointers.max() >= 0:
            counts = counts + counts[pointers]
            pointers = pointers[pointers]
        return counts[get_backpointers(terminal_tokens)] + 1

    def _last_tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of every prefix as two arrays: if the piece continues, and if it ends there."""
        data, offsets = to_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        shifts = self._table.symbol_shifts
        last_tokens = np.empty((len(shifts), len(data)), np.int32)
        max_depth = (
            np.sort(lengths)[-_MIN_VECTOR_LANES]
            if len(lengths) >= _MIN_VECTOR_LANES
            else 0
        )
        for piece_idx in np.flatnonzero(lengths > max_depth):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            last_tokens[:, span] = self._solve_alone(data[span].tobytes())

        # Sorting makes identical prefixes adjacent, so each is solved only once.
        order = pc.sort_indices(pieces).to_numpy().astype(np.int64)
        order = order[lengths[order] <= max_depth]
        positions = offsets[order]
        ends = offsets[order + 1]
        states = prefix_ids = np.zeros(len(order), np.int64)
        for depth in range(1, max_depth + 1):
            is_new = (
                np.diff(prefix_ids * _NUM_BYTE_VALUES + data[positions], prepend=-1)
                != 0
            )
            prefix_ids, prefix_positions, prefix_states = (
                is_new.cumsum() - 1,
                positions[is_new],
                states[is_new],
            )
            next_states = [
                self._step(
                    prefix_states, data[prefix_positions].astype(np.int64) + shift
                )
                for shift in shifts
            ]
            for row, match_states in zip(last_tokens, next_states, strict=True):
                row[positions] = self._first_compatible(
                    match_states, prefix_positions, depth, last_tokens[0]
                )[prefix_ids]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            prefix_ids = prefix_ids[has_next]
            states = next_states[0][prefix_ids]
        return last_tokens[0], last_tokens[-1]

    def _solve_alone(self, piece: bytes) -> list[list[int]]:
        """Solve a single piece without vectorization, for when too few pieces in the batch are as long."""
        table = self._table
        automaton = self._table.automaton
        last_tokens, state = [[table.start] for _ in table.symbol_shifts], 0
        for end, byte in enumerate(piece, 1):
            next_states = [
                automaton.step(state, byte + shift) for shift in table.symbol_shifts
            ]
            for row, match_state in zip(last_tokens, next_states, strict=True):
                token = automaton.longest[match_state]
                while not self._compatible(
                    last_tokens[0][end - table.length[token]], token
                ):
                    token = automaton.shorter[token]
                row.append(token)
            state = next_states[0]
        return [row[1:] for row in last_tokens]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        lanes = np.arange(len(states))
        while len(lanes):
            next_states[lanes] = targets = self._targets[
                self._moves.get_indexer(states * _NUM_SYMBOLS + symbols[lanes])
            ]
            lanes = lanes[targets < 0]
            states = self._fallback[states[targets < 0]]
        return next_states

    def _first_compatible(
        self,
        states: np.ndarray,
        positions: np.ndarray,
        depth: int,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        tokens = self._longest[states]
        lanes = np.flatnonzero(self._length[tokens] < depth)
        while len(lanes):
            prev_tokens = last_tokens[
                positions[lanes] - self._length[tokens[lanes]]
            ].astype(np.int64)
            pair_indices, unique_pairs = pd.factorize(
                prev_tokens * self._table.size + tokens[lanes]
            )
            lanes = lanes[
                self._clashing(*np.divmod(unique_pairs, self._table.size))[pair_indices]
            ]
            tokens[lanes] = self._shorter[tokens[lanes]]
        return tokens

    def _clashing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of incompatible pairs (the vectorized negation of `MergeTable.compatible`)."""
        is_incompatible = np.empty(len(left), bool)
        lanes = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(lanes):
            is_incompatible[lanes] = has_boundary_merge = (
                self._ranks[self._pairs.get_indexer(left * self._table.size + right)]
                < rank_limit
            )
            rank_limit = np.maximum(self._made_at[left], self._made_at[right])
            is_active = ~has_boundary_merge & (rank_limit >= 0)
            lanes = lanes[is_active]
            left = left[is_active]
            right = right[is_active]
            rank_limit = rank_limit[is_active]
            split_right = self._made_at[right] == rank_limit
            rank_limit += split_right
            left = np.where(split_right, left, self._halves[1][left])
            right = np.where(split_right, self._halves[0][right], right)
        return is_incompatible
