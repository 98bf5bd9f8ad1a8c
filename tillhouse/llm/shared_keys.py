"""Find the corpus locations whose key also occurs elsewhere, at a scale of roughly one key per word.

One Spark row per key would be several times the size of the text, so tasks pack keys into one binary value per hash
bucket. Keys are pre-aggregated map-side: a key duplicated within a chunk is resolved locally and shuffled once, without
its locations. Even a hot key therefore adds only one entry per chunk to its bucket, and no pairs are generated.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten

from tillhouse.llm.arrays import changes, group_into_lists
from tillhouse.llm.tasks import Slices, map_texts

# The owner columns identify a text; a location adds a word offset within that text.
OWNER_COLUMNS = ["owner", "checksum"]
LOCATION_DTYPE = np.dtype([("owner", "<i8"), ("checksum", "<i4"), ("word", "<i4")])

_CHUNK_BYTES = 16 * 2**20
_BUCKET_BYTES = 16 * 2**20
_BUCKETS_PER_CORE = 8

# Remainder dtype by key size in bytes. The first four bytes select the bucket, and only the remainder is shuffled.
_KEY_REMAINDER_DTYPES = {8: np.dtype("<u4"), 16: np.dtype("S12")}


class KeyBatch(NamedTuple):
    """Uniformly distributed 8- or 16-byte keys. `indexed` keys have locations; `probes` only count as occurrences."""

    indexed: np.ndarray
    places: np.ndarray
    probes: np.ndarray


def find_duplicate_key_locations(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    key_bytes: int,
    num_indexed: int,
    num_probes: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return the word offsets (`words`) of duplicate indexed keys for each `owner` and `checksum` that has any.

    An indexed key is a duplicate if it occurs again, either indexed or as a probe. `extract_keys` receives slices
    of `texts`, which must come from a scan or a sort so that a retried task produces the same chunks.
    `num_indexed` and `num_probes` are estimated key counts, used to size the buckets. With `spare_first`, there
    must be no probes, and the smallest location of each key is excluded.
    """
    remainder_dtype = _KEY_REMAINDER_DTYPES[key_bytes]
    shuffle_bytes = (
        num_indexed + num_probes
    ) * remainder_dtype.itemsize + num_indexed * LOCATION_DTYPE.itemsize
    buckets = max(
        shuffle_bytes // _BUCKET_BYTES,
        _BUCKETS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism,
    )

    def serialise_keys(slices: Slices) -> Slices:
        return map(
            partial(_serialise_chunk, buckets=buckets, spare_first=spare_first),
            _iter_chunks(map(extract_keys, slices)),
        )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(bucket, remainder_dtype, spare_first)

    serialised = map_texts(
        texts,
        serialise_keys,
        "bucket long, indexed binary, places binary, probes binary, settled binary",
    )
    duplicates = serialised.groupBy("bucket").applyInArrow(
        find_duplicates, "owner long, checksum int, words array<int>"
    )
    return duplicates.groupBy(OWNER_COLUMNS).agg(
        flatten(collect_list("words")).alias("words")
    )


def _iter_chunks(batches: Iterator[KeyBatch]) -> Iterator[KeyBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += sum(array.nbytes for array in batch)
        if buffered_bytes >= _CHUNK_BYTES:
            chunk = KeyBatch(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffered_bytes:
        yield KeyBatch(*map(np.concatenate, zip(*buffer, strict=True)))


def _lookup_duplicates(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each key is duplicated in `sorted_keys`, and its first index there. All keys must be present."""
    order = np.argsort(keys)
    first_indices = np.empty(len(keys), np.int64)
    first_indices[order] = np.searchsorted(sorted_keys, keys[order])
    return (
        np.append(sorted_keys[1:] == sorted_keys[:-1], False)[first_indices],
        first_indices,
    )


def _split_first_occurrences(
    keys: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index for each key's smallest location, and the indices of all its other locations."""
    order = np.lexsort(
        [*(locations[name] for name in reversed(LOCATION_DTYPE.names)), keys]
    )
    is_new_key = changes(keys[order])
    return order[is_new_key], order[changes(locations[order]) & ~is_new_key]


def _deduplicate_chunk(
    parcel: KeyBatch, spare_first: bool
) -> tuple[KeyBatch, np.ndarray]:
    """Return the keys to compare with other chunks, and the duplicate locations found within this chunk."""
    if spare_first:
        first, later = _split_first_occurrences(parcel.indexed, parcel.places)
        return (
            KeyBatch(parcel.indexed[first], parcel.places[first], parcel.probes),
            parcel.places[later],
        )
    sorted_keys = np.sort(np.append(parcel.indexed, parcel.probes))
    is_duplicate, first = _lookup_duplicates(parcel.indexed, sorted_keys)
    is_probe = changes(sorted_keys)
    is_probe[first[~is_duplicate]] = False
    return (
        KeyBatch(
            parcel.indexed[~is_duplicate],
            parcel.places[~is_duplicate],
            sorted_keys[is_probe],
        ),
        parcel.places[is_duplicate],
    )


def _serialise_chunk(
    parcel: KeyBatch, buckets: int, spare_first: bool
) -> pa.RecordBatch:
    def assign_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_parts = keys.view("<u4").reshape(-1, keys.itemsize // 4)
        return key_parts[:, 0] % buckets, key_parts[:, 1:]

    deduplicated, local_duplicates = _deduplicate_chunk(parcel, spare_first)
    indexed = assign_buckets(deduplicated.indexed)
    columns = {
        "indexed": indexed,
        "places": (indexed[0], deduplicated.places),
        "probes": assign_buckets(deduplicated.probes),
        "settled": (
            np.arange(len(local_duplicates)) * buckets // max(len(local_duplicates), 1),
            local_duplicates,
        ),
    }
    used_buckets = np.unique(
        np.concatenate([np.unique(bucket_ids) for bucket_ids, _ in columns.values()])
    )
    return pa.record_batch(
        {
            "bucket": used_buckets,
            **{
                name: _partition_by_bucket(*column, used_buckets)
                for name, column in columns.items()
            },
        }
    )


def _partition_by_bucket(
    bucket_ids: np.ndarray, values: np.ndarray, used_buckets: np.ndarray
) -> pa.Array:
    """Return the concatenated bytes of the values assigned to each bucket in `used_buckets`."""
    sort_keys = np.sort(bucket_ids.astype(np.int64) << 32 | np.arange(len(bucket_ids)))
    data = values[sort_keys & 0xFFFFFFFF].tobytes()
    offsets = np.append(
        np.searchsorted(sort_keys, used_buckets << 32), len(sort_keys)
    ) * (len(data) // max(len(sort_keys), 1))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(used_buckets), buffers)


def _find_bucket_duplicates(
    bucket: pa.Table, remainder_dtype: np.dtype, spare_first: bool
) -> pa.Table:
    def deserialise(name: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)

    indexed, locations = deserialise("indexed", remainder_dtype), deserialise(
        "places", LOCATION_DTYPE
    )
    if spare_first:
        _, duplicates = _split_first_occurrences(indexed, locations)
    else:
        duplicates, _ = _lookup_duplicates(
            indexed, np.sort(np.append(indexed, deserialise("probes", remainder_dtype)))
        )
    locations = np.append(locations[duplicates], deserialise("settled", LOCATION_DTYPE))
    locations = locations[
        np.lexsort([locations[name] for name in reversed(LOCATION_DTYPE.names)])
    ]
    owners, checksums, word_offsets = (
        locations[name][changes(locations)] for name in LOCATION_DTYPE.names
    )
    is_new_text = changes(owners, checksums)
    offsets_by_text = group_into_lists(
        word_offsets, np.cumsum(is_new_text) - 1, is_new_text.sum()
    )
    return pa.table(
        {
            "owner": owners[is_new_text],
            "checksum": checksums[is_new_text],
            "words": offsets_by_text,
        }
    )
