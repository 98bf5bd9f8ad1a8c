"""Learned binary codes for vectors, with exact Hamming search by multi-index hashing.

Codes are learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011). The search follows Norouzi, Punjani and
Fleet (2012): if two codes of m substrings differ in at most m * s + j bits, then by the pigeonhole principle one of
their first j + 1 substrings differs in at most s bits, or one of the others differs in fewer than s bits.
"""

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, expand_ranges

SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ROTATION_STEPS = 20

_SUBSTRING_VALUES = np.arange(2**SUBSTRING_BITS)
_TABLE_OFFSETS = np.arange(SUBSTRINGS) * len(_SUBSTRING_VALUES)

# Entry n holds all XOR masks that flip fewer than n bits of a substring.
_FLIP_MASKS_BELOW_DISTANCE = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) < n]
    for n in range(SUBSTRING_BITS + 2)
]


class BinaryCoder:
    """ITQ encoder that binarises vectors along a sample's principal axes, rotated to minimise quantisation error.

    If the vectors have fewer than `CODE_BITS` dimensions, several rotations are fitted, each with a different seed.
    """

    def __init__(self, sample: np.ndarray):
        self._scale = np.abs(sample).max()
        self._centre = (sample / self._scale).mean(axis=0)
        centred = sample / self._scale - self._centre
        pca_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        rotations = [
            _fit_itq_rotation(centred @ pca_axes, seed)
            for seed in range(0, CODE_BITS, pca_axes.shape[1])
        ]
        self._planes = (pca_axes @ np.hstack(rotations))[:, :CODE_BITS]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of `SUBSTRINGS` uint16 values."""
        bits = (vectors / self._scale - self._centre) @ self._planes > 0
        return (
            bits.reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
            @ (1 << np.arange(SUBSTRING_BITS))
        ).astype(np.uint16)


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each row of `codes` and `query_code`."""
    return sum(np.bitwise_count(codes.view(np.uint64) ^ query_code.view(np.uint64)).T)


class MultiIndex:
    """Index with one hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        keys = (codes + _TABLE_OFFSETS).ravel()
        self._codes = codes
        self._rows = np.argsort(keys, kind="stable") // SUBSTRINGS
        self._first = lengths_to_offsets(
            np.bincount(keys, minlength=SUBSTRINGS * len(_SUBSTRING_VALUES))
        )

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all rows within Hamming distance `radius` of `query_code`, inclusive."""
        substring_radius, remainder = divmod(min(radius, CODE_BITS), SUBSTRINGS)
        head_keys, tail_keys = np.split(
            (query_code + _TABLE_OFFSETS)[:, None], [remainder + 1]
        )
        probe_keys = np.append(
            head_keys ^ _FLIP_MASKS_BELOW_DISTANCE[substring_radius + 1],
            tail_keys ^ _FLIP_MASKS_BELOW_DISTANCE[substring_radius],
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[
                expand_ranges(self._first[probe_keys], self._first[probe_keys + 1])[0]
            ]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes[candidates], query_code) <= radius
        ]


def _fit_itq_rotation(projected: np.ndarray, seed: int) -> np.ndarray:
    """Fit an ITQ rotation by alternating between binarisation and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(projected.shape[1],) * 2)
    ).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vh
    return rotation
