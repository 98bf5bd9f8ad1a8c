"""Ragged arrays and 64-bit hashing in numpy, for use inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every integer of every range from a start up to its end, and the number of the range it is in."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
        owners,
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before it in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """One list per row, given the ascending row number of each value."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of all lists and the row number of each. A null list has none."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[start:end]`, read eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize

    def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (eight_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + (left + 1).astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = piece(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    steps, owners = expand_ranges(np.ones_like(long), (lengths[long] + 7) // 8)
    owners = long[owners]
    np.add.at(
        hashes, owners, piece(starts[owners] + 8 * steps, lengths[owners] - 8 * steps)
    )
    return hashes


class RollingHash:
    """Hashes any stretch of a sequence of 64-bit hashes in constant time, from polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.multiply.accumulate(
            np.full(len(values), GOLDEN_RATIO_64, np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )
        self._inverses = np.multiply.accumulate(
            np.full(len(values) + 1, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class HashSet:
    """Ascending 64-bit hashes with a directory on their leading bits, so that a lookup takes about one step."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._directory = np.searchsorted(
            hashes, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def matches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every pair of equal hashes, its position in `wanted` and its position in the set."""
        at = self._directory[(wanted >> self._shift).view(np.int64)]
        behind = np.flatnonzero(self._hashes[at] < wanted)
        while behind.size:
            at[behind] += 1
            behind = behind[self._hashes[at[behind]] < wanted[behind]]
        found = np.flatnonzero(self._hashes[at] == wanted)
        positions, owners = expand_ranges(
            at[found], np.searchsorted(self._hashes[:-1], wanted[found], "right")
        )
        return found[owners], positions
