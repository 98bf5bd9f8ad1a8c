"""Vectorized execution of a deterministic counting transducer over chunks of text.

A chunk's entry state is unknown until the preceding chunks have run. Each chunk therefore gets a state map from
every possible entry state to the resulting exit state and emitted count. The maps compose associatively, so a
parallel prefix scan over them resolves the actual entry state of every chunk.
"""

from collections.abc import Callable, Hashable

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64

# A state id is packed into one integer with either a code point or a biased count in the low bits.
_LOW_BITS = 21
_LOW_MASK = 2**_LOW_BITS - 1
_BIAS = 2 ** (_LOW_BITS - 1)

# Number of preceding symbols read to predict a chunk's entry state.
_WARMUP_LENGTH = 20
_CHUNK_BATCH_SIZE = 10_000


class Transducer:
    """Lazily compiled transition table for `step(state, code point) -> (state, count)`.

    A tokenizer's full table is far too large to precompute, but a corpus reuses a small part of it. The table is
    cleared once it exceeds `max_transitions`, which costs time but does not affect the counts.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        max_transitions: int,
    ):
        self._start = start
        self._step = step
        self._max_transitions = max_transitions
        self._clear()

    def counts(self, chunks: np.ndarray) -> np.ndarray:
        """Return the count emitted by each row of code points, reading the rows in sequence from the start state."""
        emitted = [np.zeros(0, np.int64)]
        state = self._start
        for offset in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            if self._transitions > self._max_transitions:
                self._clear()
            columns = np.ascontiguousarray(
                chunks[offset : offset + _CHUNK_BATCH_SIZE].T
            )
            entry_states, exit_states, counts = self._state_maps(
                columns, self._number(state)
            )
            path = np.arange(len(entry_states)), _resolve_entry_states(
                entry_states, exit_states
            )
            emitted.append(counts[path])
            state = self._states[exit_states[path][-1]]
        return np.concatenate(emitted)

    def _state_maps(
        self, columns: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return entry states, exit states and counts, with one row per chunk, padded with state 0.

        Maps are extended until each covers every exit state of the previous map.
        """
        predicted_states, _ = self._run(
            np.full(columns.shape[1] - 1, self._number(self._start)),
            columns[-_WARMUP_LENGTH:, :-1],
        )
        pending = np.append(initial_state, predicted_states)
        entry_states = []
        exit_states = []
        counts = []
        while (chunk_indices := np.flatnonzero(pending)).size:
            reached = np.zeros_like(pending)
            emitted = np.zeros_like(pending)
            reached[chunk_indices], emitted[chunk_indices] = self._run(
                pending[chunk_indices], columns.take(chunk_indices, axis=1)
            )
            entry_states.append(pending)
            exit_states.append(reached)
            counts.append(emitted)
            pending = np.append(0, reached[:-1])
            pending[(np.array(entry_states) == pending).any(axis=0)] = 0
        return (
            np.column_stack(entry_states),
            np.column_stack(exit_states),
            np.column_stack(counts),
        )

    def _run(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.full(len(states), -_BIAS * len(columns))
        transitions = states << _LOW_BITS
        for symbols in columns:
            transitions = self._follow(transitions & ~_LOW_MASK | symbols)
            counts += transitions & _LOW_MASK
        return transitions >> _LOW_BITS, counts

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        while 2 * (self._transitions + len(keys)) > len(self._keys):
            existing_keys = self._keys[self._keys != 0]
            transitions = self._moves[self._keys != 0]
            self._keys, self._moves = np.zeros((2, 2 * len(self._keys)), np.int64)
            self._moves[self._slots(existing_keys)] = transitions
        slots = self._slots(keys)
        transitions = self._moves[slots]
        if (misses := np.flatnonzero(transitions == 0)).size:
            new_slots = np.unique(slots[misses])
            self._moves[new_slots] = [
                self._compiled(key) for key in self._keys[new_slots].tolist()
            ]
            self._transitions += len(new_slots)
            transitions[misses] = self._moves[slots[misses]]
        return transitions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot in the open-addressed hash table by linear probing, inserting any missing keys."""
        slot_mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - slot_mask.bit_length()
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while unresolved.size:
            to_insert = unresolved[self._keys[slots[unresolved]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & slot_mask
        return slots

    def _compiled(self, key: int) -> int:
        state, count = self._step(self._states[key >> _LOW_BITS], key & _LOW_MASK)
        return self._number(state) << _LOW_BITS | count + _BIAS

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _clear(self) -> None:
        self._states, self._numbers, self._transitions = [None], {}, 0
        self._keys, self._moves = np.zeros((2, 1024), np.int64)


def _resolve_entry_states(
    entry_states: np.ndarray, exit_states: np.ndarray
) -> np.ndarray:
    """Return the column of each chunk's actual entry state, by a Hillis-Steele scan from the first chunk's column 0."""
    next_columns = (exit_states[:-1, :, None] == entry_states[1:, None, :]).argmax(
        axis=2
    )
    stride = 1
    while stride < len(next_columns):
        next_columns[stride:] = np.take_along_axis(
            next_columns[stride:], next_columns[:-stride], axis=1
        )
        stride *= 2
    return np.append(0, next_columns[:, 0])
