"""Deduplicate passages across documents using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its n-grams, so identical windows have
the same minimiser. Consecutive windows usually share it too and form a super-k-mer, which is
shuffled to the minimiser's bucket as one packed string instead of once per window. Within a
bucket, duplicates are found by sorting the windows by their words.

Minimisers are counted first. One that occurs in only one document cannot belong to a duplicate, so
its text is never shuffled. Buckets of very frequent minimisers are salted to limit skew.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, pmod, struct, xxhash64

from wickline.llm import arrays
from wickline.llm.blocks import annotate_blocks, map_blocks, sanitized_text
from wickline.llm.tables import (
    DOCUMENT_KEY,
    LAST_ID,
    Store,
    attach,
    keyed_texts,
    materialize_table,
    scratch_tables,
)
from wickline.llm.words import TokenizedTexts, window_hashes

WINDOW = 50
MINIMISER_WORDS = 8
BUCKET_WINDOWS = 1 << 15
_MAX_RUN_LENGTH = 4096
_KEY_SCHEMA = "id long, version long"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, the ``removed`` word spans and ``kept_text``, which preserves
    the remaining words' whitespace. Windows are compared on the original input, and repeats within
    one document are kept. ``bucket_windows`` limits bucket size and never affects the result.

    Null text is treated as empty. Rows sharing an id are not deduplicated against each other, and
    null ids sort last. Duplicate rows are preserved, as are all columns not named above.
    """
    texts = keyed_texts(documents)
    with scratch_tables(documents.sparkSession, "windows") as store:
        packed = _build_packed_super_kmers(texts, window, bucket_windows, store)
        schema = f"{_KEY_SCHEMA}, start int, end int, digest binary"
        find_duplicates = partial(_find_bucket_duplicates, window=window)
        candidates = store(
            map_blocks(packed, find_duplicates, schema, together="bucket")
        )
        duplicates = candidates.where("digest IS NULL").unionByName(
            _find_cross_part_duplicates(candidates, store)
        )
        spans = collect_set(struct("start", "end")).alias("removed")
        removed = materialize_table(
            duplicates.groupBy(DOCUMENT_KEY).agg(spans), "repeats"
        )
    return annotate_blocks(
        attach(documents, removed, "removed"),
        _remove_spans,
        "n_words long, n_removed long, removed array<struct<start int, end int>>, kept_text string",
        sanitized_text(),
        col("removed"),
    )


def _build_packed_super_kmers(
    texts: DataFrame, window: int, bucket_size: int, store: Store
) -> DataFrame:
    """Return the text and bucket of each super-k-mer whose minimiser is in multiple documents."""
    schema = f"{_KEY_SCHEMA}, start int, windows int, minimiser long"
    runs = store(
        map_blocks(texts, partial(_extract_super_kmers, window=window), schema)
    )
    minimiser_stats = runs.groupBy("minimiser").agg(
        (F.min("id") < F.max("id")).alias("shared"),
        ceil(F.sum("windows") / bucket_size).alias("parts"),
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), col("parts"))
    bucket = xxhash64("minimiser", salt).alias("bucket")
    run = struct("start", "windows", bucket, (col("parts") > 1).alias("split"))
    candidate_runs = (
        runs.join(store(minimiser_stats.where("shared")), "minimiser")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set(run).alias("runs"))
    )
    return map_blocks(
        texts.join(candidate_runs, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY),
        partial(_pack_runs, window=window),
        f"{_KEY_SCHEMA}, start int, bucket long, split boolean, text binary",
    )


def _extract_super_kmers(block: pa.RecordBatch, window: int) -> dict:
    """Return the runs of consecutive windows that share a minimiser."""
    words = TokenizedTexts.of(block["text"])
    ngram_size = min(MINIMISER_WORDS, window)
    min_hashes = window_hashes(words.hashes(), range(ngram_size))
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts, counts = words.windows(window)
    minimisers = min_hashes[window_starts]
    row = arrays.parent_indices(counts)
    start = arrays.concat_ranges(0, counts)
    run_starts = np.flatnonzero(
        arrays.run_starts(minimisers) | (start % _MAX_RUN_LENGTH == 0)
    )
    return {
        **_take_document_keys(block, row[run_starts]),
        "start": start[run_starts],
        "windows": np.diff(run_starts, append=len(window_starts)),
        "minimiser": minimisers[run_starts].view(np.int64),
    }


def _pack_runs(block: pa.RecordBatch, window: int) -> dict:
    """Pack the words of each candidate run into one string, separated by single spaces."""
    words = TokenizedTexts.of(block["text"])
    runs = block["runs"].flatten()
    row = pc.list_parent_indices(block["runs"]).to_numpy()
    first = words.bounds[row] + runs.field("start").to_numpy()
    last = first + runs.field("windows").to_numpy() + window - 2
    data = words.data.tobytes()
    spans = zip(words.starts[first].tolist(), words.ends[last].tolist())
    return {
        **_take_document_keys(block, row),
        **{name: runs.field(name) for name in ("start", "bucket", "split")},
        "text": [b" ".join(data[start:end].split()) for start, end in spans],
    }


def _find_bucket_duplicates(block: pa.RecordBatch, window: int) -> dict:
    """Return duplicate spans, plus windows with a digest to compare across a split bucket."""
    words = TokenizedTexts.of(block["text"])
    window_starts, counts = words.windows(window)
    word_ids = sliding_window_view(words.numbers(), window)[window_starts]
    window_keys = pa.Array.from_buffers(
        pa.binary(window * word_ids.itemsize),
        len(word_ids),
        [None, pa.py_buffer(word_ids)],
    )
    rank = pc.rank(window_keys, tiebreaker="dense").to_numpy().astype(np.intp)
    row = arrays.parent_indices(counts)
    doc_ids = block["id"].to_numpy()[row]
    min_doc_ids = np.full(rank.max() + 1, LAST_ID)
    np.minimum.at(min_doc_ids, rank, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[rank]
    run_starts, run_ends = _find_marked_runs(row, is_duplicate)
    unresolved = np.flatnonzero(~is_duplicate & block["split"].to_numpy(False)[row])
    spans = zip(
        words.starts[window_starts[unresolved]],
        words.ends[window_starts[unresolved] + window - 1],
    )
    digests = [
        hashlib.blake2b(words.data[a:b], digest_size=16).digest() for a, b in spans
    ]
    start = arrays.concat_ranges(block["start"].to_numpy(), counts)
    return {
        **_take_document_keys(block, row[np.append(run_starts, unresolved)]),
        "start": start[np.append(run_starts, unresolved)],
        "end": start[np.append(run_ends - 1, unresolved)] + window,
        "digest": [None] * len(run_starts) + digests,
    }


def _find_cross_part_duplicates(candidates: DataFrame, store: Store) -> DataFrame:
    """Return windows that duplicate an earlier document in another part of a split bucket."""
    unresolved = candidates.where("digest IS NOT NULL")
    id_ranges = unresolved.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_digests = store(id_ranges.where("first < last"))
    return (
        unresolved.join(shared_digests, "digest")
        .where("id > first")
        .select(candidates.columns)
    )


def _remove_spans(block: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(block["text"])
    spans = block["removed"].flatten()
    offset = words.bounds[pc.list_parent_indices(block["removed"]).to_numpy()]
    starts, ends = (offset + spans.field(name).to_numpy() for name in ("start", "end"))
    is_removed = arrays.span_mask(starts, ends, len(words))
    row = arrays.parent_indices(words.counts)
    run_starts, run_ends = _find_marked_runs(row, is_removed)
    offset, text_end = (
        words.bounds[row[run_starts]],
        words.byte_bounds[row[run_starts] + 1],
    )
    merged = pa.StructArray.from_arrays(
        [run_starts - offset, run_ends - offset], ["start", "end"]
    )
    byte_ends = np.minimum(np.append(words.starts, len(words.data))[run_ends], text_end)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[run_starts], byte_ends - words.starts[run_starts]
        )
    ] = False
    output_offsets = arrays.sizes_to_offsets(
        arrays.row_sums(keep_mask, words.byte_bounds)
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.row_sums(is_removed, words.bounds),
        "removed": arrays.list_array(merged, np.searchsorted(run_starts, words.bounds)),
        "kept_text": arrays.binary_array(words.data[keep_mask], output_offsets),
    }


def _find_marked_runs(
    row_indices: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, split at row boundaries."""
    starts = np.flatnonzero(arrays.run_starts(row_indices, mask))
    return starts[mask[starts]], np.append(starts, len(row_indices))[1:][mask[starts]]


def _take_document_keys(block: pa.RecordBatch, row_indices: np.ndarray) -> dict:
    return {name: block[name].take(row_indices) for name in DOCUMENT_KEY}
