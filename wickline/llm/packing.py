"""Store large numbers of small records as compressed arrays to avoid per-row overhead.

A packed n-gram takes about four bytes, a tenth of what it would take as its own row. Spark
shuffles the arrays by ``shard``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wickline.llm.arrays import sizes_to_offsets, run_starts

# Short matches in numeric data are coincidental. Encoding them takes time and saves no space.
_COMPRESSION_PARAMS = {"min_match": 7, "hash_log": 8}


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> list[bytes]:
    """Compress a numeric array, optionally split at ``offsets``. Integers must be non-negative.

    Floats are stored in single precision. Each byte plane is compressed separately, because the
    high-order bytes vary little.
    """
    is_float = values.dtype.kind == "f"
    dtype = np.dtype("f4") if is_float else np.min_scalar_type(values.max(initial=0))
    planes = values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T.copy()
    offsets = [0, len(values)] if offsets is None else offsets.tolist()
    params = zstandard.ZstdCompressionParameters.from_level(1, **_COMPRESSION_PARAMS)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    packed = []
    for start, stop in zip(offsets, offsets[1:]):
        stream = compressor.compressobj((stop - start) * dtype.itemsize)
        compressed_planes = [
            stream.compress(plane[start:stop])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        packed.append(
            b"".join([dtype.str.encode(), *compressed_planes, stream.flush()])
        )
    return packed


def unpack(rows: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Decompress each column and concatenate its rows into one array."""
    return [_unpack_column(rows[column]) for column in columns]


def pack_sorted(values: np.ndarray, offsets: np.ndarray | None = None) -> list[bytes]:
    """Like ``pack``, but delta-encode ascending integers so that they take fewer bits."""
    deltas = np.diff(values, prepend=0)
    if offsets is not None:
        starts = offsets[offsets < len(values)]
        deltas[starts] = values[starts]
    return pack(deltas, offsets)


def unpack_sorted(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Decode a column written by ``pack_sorted`` and concatenate its rows into one array."""
    values = _unpack_column(rows[column])
    for segment in np.split(values, _row_bounds(rows[column])[1:-1]):
        np.cumsum(segment, out=segment)
    return values


def _row_bounds(column: pa.Array) -> np.ndarray:
    return sizes_to_offsets([_read_layout(packed)[1] for packed in column.to_pylist()])


def _read_layout(packed: bytes) -> tuple[np.dtype, int]:
    """Return the dtype and length of a packed array."""
    dtype = np.dtype(packed[:3].decode())
    return dtype, zstandard.frame_content_size(memoryview(packed)[3:]) // dtype.itemsize


def _unpack_column(column: pa.Array) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    arrays = [np.zeros(0, int)]
    for packed in column.to_pylist():
        dtype, size = _read_layout(packed)
        planes = np.frombuffer(
            decompressor.decompress(memoryview(packed)[3:]), np.uint8
        )
        *low_planes, high_plane = planes.reshape(dtype.itemsize, size)
        values = high_plane.astype(f"<u{dtype.itemsize}", copy=False)
        for plane in reversed(low_planes):
            values <<= 8
            values |= plane
        arrays.append(values.view(dtype))
    output_dtype = float if arrays[-1].dtype.kind == "f" else np.int64
    return np.concatenate(arrays, dtype=output_dtype, casting="unsafe")


def shard_sort_order(shard_ids: np.ndarray) -> np.ndarray:
    """Return the stable sort order by shard, used by ``scatter_records`` and for the replies."""
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def scatter_records(
    shard_ids: np.ndarray, records: Mapping[str, np.ndarray], sender: int | None = None
) -> dict:
    """Pack records into one row per non-empty shard, tagged with ``sender`` to route replies."""
    order = shard_sort_order(shard_ids)
    sizes = np.bincount(shard_ids)
    target_shards = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[target_shards])
    packed = {name: pack(values[order], offsets) for name, values in records.items()}
    return {"shard": target_shards, "sender": [sender] * len(target_shards), **packed}


def build_replies(
    requests: pa.Table, key_col: str, results: Mapping[str, np.ndarray]
) -> dict:
    """Build one reply row per request row, with a result for each record packed in ``key_col``."""
    offsets = _row_bounds(requests[key_col])
    packed = {name: pack(values, offsets) for name, values in results.items()}
    return {name: requests[name].to_numpy() for name in ("shard", "sender")} | packed


def gather_replies(
    replies: pa.Table, shard_ids: np.ndarray, *columns: str
) -> list[np.ndarray]:
    """Unpack the replies for records scattered to ``shard_ids``, in the original record order."""
    inverse_order = np.empty(len(shard_ids), np.intp)
    inverse_order[shard_sort_order(shard_ids)] = np.arange(len(shard_ids))
    return [
        values[inverse_order] for values in unpack(replies.sort_by("shard"), *columns)
    ]


def distinct_records(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct record, in sorted order, and the dense rank of every record.

    NumPy's ``sort`` is four times as fast as ``argsort``, so this uses a radix sort that stores
    each digit's index in its low bits.
    """
    indices = np.arange(len(columns[0]))
    index_bits, order, digits = len(indices).bit_length(), None, []
    for digit in _radix_digits(columns, 63 - index_bits):
        digit = digit if order is None else digit[order]
        digit <<= index_bits
        digit |= indices
        digit.sort()
        permutation = digit & ((1 << index_bits) - 1)
        digit >>= index_bits
        order = permutation if order is None else order[permutation]
        digits = [digit, *(lower_digit[permutation] for lower_digit in digits)]
    is_run_start = run_starts(*digits)
    ranks = np.empty_like(indices)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[np.flatnonzero(is_run_start)], ranks


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Concatenate the columns' bits and yield ``width``-bit digits, least significant first."""
    digit, used_bits = np.zeros_like(columns[0]), 0
    for column in reversed(columns):
        bits = int(column.max(initial=0)).bit_length()
        while bits > (free_bits := width - used_bits):
            yield digit | (column & ((1 << free_bits) - 1)) << used_bits
            column = column >> free_bits
            bits = bits - free_bits
            digit = 0
            used_bits = 0
        digit = digit | column << used_bits
        used_bits = used_bits + bits
    yield digit


def find_records(
    records: Sequence[np.ndarray], queries: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Search sorted records as a trie, combining the first two columns if they fit in one key.

    Returns one array per column from the second onward. It holds, for each query, the index of
    the first record matching the prefix through that column, or -1 if there is none.
    """
    radices = [
        int(max(a.max(initial=0), b.max(initial=0))) + 1
        for a, b in zip(records, queries)
    ]
    start_level = int(radices[0] * radices[1] < 2**63)
    record_node, node = (records[0], queries[0]) if start_level else (0, 0)
    matches = []
    for i in range(start_level, len(radices)):
        keys = record_node * radices[i] + records[i]
        query_keys = node * radices[i] + queries[i]
        node = np.searchsorted(keys, query_keys)
        node = (node + 1) * (
            np.append(keys, np.iinfo(np.int64).max)[node] == query_keys
        ) - 1
        matches.append(node)
        if i + 1 < len(radices):
            record_node = np.maximum.accumulate(np.arange(len(keys)) * run_starts(keys))
    return matches[1 - start_level :]


def look_up(
    query_keys: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Return the values for each query key, defaulting to zero for missing keys."""
    rows = (
        pc.index_in(query_keys, pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
        .astype(np.intp)
    )
    return [np.append(column, 0)[rows] for column in values]
