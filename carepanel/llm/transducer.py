"""A deterministic transducer that counts byte-level BPE tokens, with vectorised execution over chunks.

A state is the sequence of pending bytes whose tokenization may still change with further input. A transition
consumes one symbol and emits the number of tokens it finalises. Only a tiny fraction of all states is
ever reached, so transitions are compiled lazily from the merge table on first use.
"""

from itertools import accumulate, pairwise

import numpy as np

# Symbols below ``ENDS_PIECE`` are plain bytes; adding ``ENDS_PIECE`` marks the last byte of a piece (pre-token).
ENDS_PIECE, NOTHING, ADDED_TOKEN = 256, 512, 513
START_STATE = 0

_ROW_WIDTH = 16
_ROWS_PER_STATE = ADDED_TOKEN // _ROW_WIDTH + 1
_UNKNOWN = -1
_NO_MERGE = 1 << 30
_SPLIT_CACHE_SIZE = 80_000


def _grow_array(array: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        array
        if size <= len(array)
        else np.append(array, np.full(size // 2, fill_value, array.dtype))
    )


class MergeTransducer:
    """Transducer for a BPE merge table, given as token pairs in priority order."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._unfinished = {
            token[:length] for token in tokens for length in range(len(token))
        } | {b""}
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states. They are recompiled on demand."""
        self.pending, self._states, self._cuts = [b""], {b"": START_STATE}, {}
        # A two-level lookup keeps the table sparse. Row 0 is shared by all rows with no compiled transition.
        self._row_starts = np.zeros(2 * _ROWS_PER_STATE, np.int32)
        self._arcs, self._arcs_used = (
            np.full(2 * _ROW_WIDTH, _UNKNOWN, np.int64),
            _ROW_WIDTH,
        )

    def state_of(self, pending: bytes) -> int:
        """Get or create the state for the ``pending`` bytes read since the last finalised token."""
        if pending not in self._states:
            self._states[pending] = len(self.pending)
            self.pending.append(pending)
            self._row_starts = _grow_array(
                self._row_starts, len(self.pending) * _ROWS_PER_STATE, 0
            )
        return self._states[pending]

    def _token_bounds(self, data: bytes) -> tuple[int, ...]:
        if data not in self._cuts:
            if len(self._cuts) >= _SPLIT_CACHE_SIZE:
                self._cuts.clear()
            tokens = [data[i : i + 1] for i in range(len(data))]
            while len(tokens) > 1:
                ranks = [self._ranks.get(pair, _NO_MERGE) for pair in pairwise(tokens)]
                if (best_rank := min(ranks)) == _NO_MERGE:
                    break
                i = ranks.index(best_rank)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            self._cuts[data] = (0, *accumulate(map(len, tokens)))
        return self._cuts[data]

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        """Return the next state and the number of tokens emitted.

        For any continuation, the token covering the next byte starts where the rest of ``data`` is a
        token prefix, and the bytes before it are tokenized as they would be on their own. A token is
        final once all of these candidate tokenizations agree on it.
        """
        if symbol >= NOTHING:
            return state, int(symbol == ADDED_TOKEN)
        data = self.pending[state] + bytes([symbol % ENDS_PIECE])
        bounds = self._token_bounds(data)
        if symbol >= ENDS_PIECE:
            return START_STATE, len(bounds) - 1
        candidate_bounds = (
            self._token_bounds(data[:i])
            for i in range(len(data))
            if data[i:] in self._unfinished
        )
        final_bound = max(set(bounds).intersection(*candidate_bounds))
        return self.state_of(data[final_bound:]), bounds.index(final_bound)

    def _compile(self, state: int, symbol: int) -> None:
        next_state, emitted = self._transition(state, symbol)
        row = state * _ROWS_PER_STATE + symbol // _ROW_WIDTH
        if not self._row_starts[row]:
            self._row_starts[row], self._arcs_used = (
                self._arcs_used,
                self._arcs_used + _ROW_WIDTH,
            )
            self._arcs = _grow_array(self._arcs, self._arcs_used, _UNKNOWN)
        self._arcs[self._row_starts[row] + symbol % _ROW_WIDTH] = (
            next_state << 32 | emitted
        )

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks (rows of symbols) in lockstep from ``states``, returning their exit states and token counts."""
        emitted = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            rows = symbols // _ROW_WIDTH
            columns = symbols & _ROW_WIDTH - 1
            while (
                arcs := self._arcs.take(
                    self._row_starts.take(states * _ROWS_PER_STATE + rows) + columns
                )
            ).min() < 0:
                uncompiled = np.flatnonzero(arcs < 0)
                for state, symbol in set(
                    zip(states[uncompiled].tolist(), symbols[uncompiled].tolist())
                ):
                    self._compile(state, symbol)
            states = arcs >> 32
            emitted += arcs.astype(np.int32)
        return states, emitted


def _build_state_maps(
    transducer: MergeTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk's possible entry states to those of the next chunk, and count the tokens emitted for each.

    Column 0 is the start state. Columns are added until every exit state of a chunk is an entry state of the next.
    """
    entries, exits, emitted = (np.zeros((len(chunks), 0), np.int64) for _ in range(3))
    mid_piece_rows = np.flatnonzero((chunks[:-1] < ENDS_PIECE).all(axis=1)) + 1
    new_entries = np.full(len(chunks), START_STATE)
    while (rows := np.flatnonzero(new_entries != _UNKNOWN)).size:
        new_exits = np.full(len(chunks), _UNKNOWN)
        token_counts = np.zeros(len(chunks), np.int64)
        new_exits[rows], token_counts[rows] = transducer.run(
            chunks[rows], new_entries[rows]
        )
        entries, exits, emitted = map(
            np.column_stack,
            ((entries, new_entries), (exits, new_exits), (emitted, token_counts)),
        )

        state_maps = np.full(exits.shape, _UNKNOWN)
        for column in range(entries.shape[1]):
            state_maps[:-1][exits[:-1] == entries[1:, [column]]] = column
        new_entries = np.append(
            _UNKNOWN, np.where(state_maps == _UNKNOWN, exits, _UNKNOWN)[:-1].max(axis=1)
        )
        # In a long periodic piece a new phase would propagate only one chunk per pass, so try it speculatively on all its chunks.
        if entries.shape[1] > 1 and (
            pending_length := len(
                transducer.pending[max(new_entries.max(), START_STATE)]
            )
        ):
            for row in mid_piece_rows[new_entries[mid_piece_rows] == _UNKNOWN]:
                state = transducer.state_of(
                    chunks[row - 1, -pending_length:].astype(np.uint8).tobytes()
                )
                new_entries[row] = _UNKNOWN if state in entries[row] else state
    return np.maximum(state_maps, 0), emitted


def cumulative_token_counts(
    transducer: MergeTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, using a prefix scan that composes their state maps."""
    state_maps, emitted = _build_state_maps(transducer, chunks)
    stride = 1
    while stride < len(chunks):
        previous_maps = state_maps[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], previous_maps, axis=1
        )
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], previous_maps, axis=1
        )
        stride *= 2
    return emitted[:, 0]
