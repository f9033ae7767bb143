"""Count tokens per document in flat, unindexed token files.

Each file contains only token ids, with an end-of-document id after each document. Tasks read
separate blocks and locate these separators with one vectorised comparison. A document can span
many blocks, so a prefix scan then gives each block the number of documents that ended before it
and the offset at which the last of them ended.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wickline.functions import with_expressions
from wickline.llm.blocks import map_blocks
from wickline.llm.tables import materialize_table, with_prefix_scans
from wickline.session import get_shuffle_partitions

BLOCK_TOKENS = 1 << 22
_CHUNK_BLOCKS = 256


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and byte ``length`` of a folder's token files without reading them."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select("path", "length")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    uri = f"file:{path}" if path.startswith("/") else re.sub("^s3[an]:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def count_document_tokens(
    files: DataFrame,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files`` (path, length), reading ids as NumPy ``token_dtype``.

    Each row has the ``path``, the document's ``doc_index`` and ``start`` in that file, and
    ``n_tokens`` excluding the separator. Consecutive separators delimit an empty document. Tokens
    after the last separator form a document with ``terminated`` false; a partial token is ignored.

    Empty files, null paths and null lengths produce no rows. A file listed more than once is read
    once, up to its largest listed length. Other columns are ignored.
    """
    token_bytes = np.dtype(token_dtype).itemsize

    def find_document_ends(batch: pa.RecordBatch) -> dict:
        path, total_tokens, block = (column[0].as_py() for column in batch.columns)
        offset = block * block_tokens
        count = min(block_tokens, total_tokens - offset)
        filesystem, file_path = resolve_arrow_path(path)
        with filesystem.open_input_file(file_path) as file:
            ids = np.frombuffer(
                file.read_at(count * token_bytes, offset * token_bytes),
                token_dtype,
                count,
            )
        ends = offset + np.flatnonzero(ids == separator)
        if offset + count == total_tokens and ids[-1] != separator:
            ends = np.append(ends, total_tokens)
        return {
            "path": [path],
            "tokens": [total_tokens],
            "block": [block],
            "ends": [ends],
        }

    file_sizes = files.groupBy("path").agg(
        expr(f"max(length) DIV {token_bytes}").alias("tokens")
    )
    blocks = with_expressions(
        file_sizes.where("path IS NOT NULL AND tokens > 0"),
        block=f"explode(sequence(0, (tokens - 1) DIV {block_tokens}))",
    ).repartition(get_shuffle_partitions(files.sparkSession), "path", "block")
    schema = "path string, tokens long, block long, ends array<long>"
    scanned = with_expressions(
        materialize_table(
            map_blocks(blocks, find_document_ends, schema, weigh=None, size=1),
            "separators",
        ),
        chunk=f"block DIV {_CHUNK_BLOCKS}",
        ended="size(ends)",
        next_start="array_max(ends) + 1",
    )
    indexed_blocks = with_prefix_scans(
        scanned,
        "path",
        ["block"],
        first_index=("sum", "ended"),
        first_start=("max", "next_start"),
    )
    starts = "transform(ends, (stop, k) -> coalesce(get(ends, k - 1) + 1, first_start))"
    documents = with_expressions(indexed_blocks, starts=starts).selectExpr(
        "path",
        "tokens",
        "first_index",
        "posexplode(arrays_zip(starts, ends)) AS (k, span)",
    )
    return documents.selectExpr(
        "path",
        "first_index + k AS doc_index",
        "span.starts AS start",
        "span.ends - span.starts AS n_tokens",
        "span.ends < tokens AS terminated",
    )
