"""Cluster near-duplicate documents.

Exact copies are deduplicated first. Texts that share an Order MinHash sketch form a bucket of
candidates. A candidate pair verified by sequence alignment becomes an edge, and each connected
component of the resulting graph is a cluster.

Candidate pairs are never materialized. Texts are compared in tiles of bounded size, each of which
emits only a spanning forest. A regular bucket is one tile. An oversized (``crowded``) bucket is
processed in three steps, none of which can lose a match:

1. Prune texts that have too many unique shingles to match any other text.
2. Split the rest into blocks and compare each block with the pivot, the bucket's most
   representative text. This connects a large group of near duplicates in linear time.
3. Compare only the texts not yet connected to the pivot with the other blocks. This step is
   quadratic for a bucket of many texts that are similar but fall below the threshold.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from wickline.llm.arrays import list_array, parent_indices, run_starts
from wickline.llm.blocks import map_blocks, temp_column_name, sanitized_text
from wickline.llm.components import find_component_roots, with_root
from wickline.llm.order_minhash import (
    Shingles,
    Similarity,
    has_common_subsequence,
    count_shared_shingles,
)
from wickline.llm.tables import (
    LAST_ID,
    Store,
    document_join_key,
    materialize_table,
    scratch_tables,
)

BLOCK_TEXTS = 256
# Texts with more shingles than this count proportionally more toward the block size.
_TYPICAL_SHINGLE_COUNT = 1000


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each document's near-duplicate cluster.

    Case and whitespace are ignored. A text shorter than one shingle matches only texts with the
    same words. Null, empty and blank texts form one cluster. A cluster with only null ids has a
    null ``class_id``. Duplicate rows and other columns are preserved, but an existing ``class_id``
    is overwritten. ``block_texts`` limits the tile size and does not affect the result.
    """
    digest_col = temp_column_name()
    class_col = temp_column_name()
    clusters = _cluster_texts(documents, similarity, block_texts).select(
        "digest", "leader.id"
    )
    joined = documents.withColumn(digest_col, _text_digest()).join(
        clusters.toDF(digest_col, class_col), digest_col
    )
    return joined.withColumn("class_id", nullif(class_col, lit(LAST_ID))).drop(
        digest_col, class_col
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing a row with the minimum id."""
    key_col = temp_column_name()
    digest_col = temp_column_name()
    row_num_col = temp_column_name()
    clusters = _cluster_texts(documents, similarity, block_texts)
    leaders = (
        clusters.where("digest = leader.digest")
        .select("leader.*")
        .toDF(key_col, digest_col)
    )
    keyed = documents.withColumns(
        {key_col: document_join_key(), digest_col: _text_digest()}
    )
    row_num = row_number().over(
        Window.partitionBy(key_col, digest_col).orderBy(key_col)
    )
    ranked = keyed.join(leaders, [key_col, digest_col], "semi").withColumn(
        row_num_col, row_num
    )
    return ranked.where(col(row_num_col) == 1).drop(key_col, digest_col, row_num_col)


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def _text_weight() -> Column:
    return greatest(col("shingles") / _TYPICAL_SHINGLE_COUNT, lit(1))


def _cluster_texts(
    documents: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Map each distinct text's ``digest`` to the id and digest of its cluster's ``leader``."""
    texts = documents.select(document_join_key(), _text_digest(), sanitized_text())
    with scratch_tables(documents.sparkSession, "sketches") as store:
        schema = "id long, digest binary, shingles int, sketches array<long>"
        nodes = store(
            map_blocks(texts, partial(_compute_sketches, similarity=similarity), schema)
            .groupBy("digest", "shingles", "sketches")
            .agg(F.min("id").alias("id"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = nodes.select("node", "shingles", explode("sketches").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            count("*").alias("size"),
            (F.sum(_text_weight()) > block_texts).alias("crowded"),
        )
        members = store(
            members.join(store(buckets.where("size > 1").drop("size")), "bucket")
        )
        candidate_keys = nodes.join(members, "node", "semi").select(
            "id", "digest", "node"
        )
        joined = texts.join(candidate_keys, ["id", "digest"]).dropDuplicates(
            ["id", "digest"]
        )
        candidates = store(joined.select("node", "text"))
        roots = _CandidateVerifier(candidates, similarity, block_texts, store).roots(
            members
        )
        labeled = with_root(nodes.select("node", "id", "digest"), roots, "node", "root")
        leaders = labeled.groupBy("root").agg(
            F.min(struct("id", "digest")).alias("leader"), count("*").alias("size")
        )
        clusters = labeled.join(store(leaders.where("size > 1")), "root", "left")
        leader = coalesce("leader", struct("id", "digest")).alias("leader")
        return materialize_table(clusters.select("digest", leader), "classes")


def _compute_sketches(block: pa.RecordBatch, similarity: Similarity) -> dict:
    shingles = Shingles.of(block["text"], similarity.shingle_words)
    sketches = shingles.sketches(similarity)
    return {
        "id": block["id"],
        "digest": block["digest"],
        "shingles": np.diff(shingles.bounds),
        "sketches": list_array(
            sketches.ravel(), np.arange(len(block) + 1) * sketches.shape[1]
        ),
    }


class _CandidateVerifier:
    """Verifies the candidates in each bucket, given a DataFrame of ``node`` and ``text``."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, block_texts: int, store: Store
    ):
        self._texts = texts
        self._similarity = similarity
        self._block_texts = block_texts
        self._store = store

    def roots(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for the connected components of matches within buckets."""
        regular_buckets = members.where("NOT crowded").groupBy("bucket")
        groups = regular_buckets.agg(collect_set("node").alias("nodes")).select("nodes")
        if members.where("crowded").isEmpty():
            return self._components(_build_tiles(groups))
        oversized = self._linkable(members.where("crowded"))
        blocks = oversized.groupBy(
            "bucket", "pivot", pmod(xxhash64("node"), col("blocks"))
        )
        nodes = array_union(collect_set("node"), array("pivot")).alias("nodes")
        roots = self._components(
            _build_tiles(groups.union(blocks.agg(nodes).select("nodes")))
        )
        new_roots = self._components(self._remaining_tiles(oversized, roots))
        return (
            with_root(roots, new_roots, "root", "root")
            .select("node", "root")
            .union(new_roots)
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match, and add each bucket's ``pivot`` and ``blocks``."""
        threshold = self._similarity.threshold
        min_match_ratio = self._similarity.share_of_both
        explode_shingles = partial(
            _labelled_shingles, width=self._similarity.shingle_words
        )
        texts = self._texts.join(members, "node", "semi")
        unique_counts = (
            map_blocks(texts, explode_shingles, "node long, shingle long")
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("own"))
        )
        shared_count = col("shingles") - coalesce("own", lit(0))
        members = members.join(unique_counts, "node", "left").withColumn(
            "shared", shared_count
        )
        members = self._store(
            members.where(col("shared") + 1 > col("shingles") * threshold)
        )
        buckets = members.groupBy("bucket").agg(
            max_by("node", col("shared") / col("shingles")).alias("pivot"),
            F.min("shingles").alias("shortest"),
            self._blocks(lit(True)).alias("blocks"),
        )
        min_matches = (col("shingles") + col("shortest")) * min_match_ratio
        members = members.join(self._store(buckets), "bucket")
        return self._store(members.where(col("shared") >= min_matches))

    def _remaining_tiles(self, oversized: DataFrame, roots: DataFrame) -> DataFrame:
        """Pair each block of texts not connected to the pivot with its bucket's other blocks."""
        labeled = with_root(
            with_root(oversized, roots, "node", "root"), roots, "pivot", "pivot"
        )
        labeled = self._store(labeled.withColumn("apart", col("root") != col("pivot")))
        buckets = labeled.groupBy("bucket").agg(
            self._blocks(col("apart")).alias("outer_blocks"),
            self._blocks(~col("apart")).alias("inner_blocks"),
        )
        n_outer = col("outer_blocks")
        n_inner = col("inner_blocks")
        node_hash = xxhash64("node")
        block_id = when(col("apart"), pmod(node_hash, n_outer)).otherwise(
            n_outer + pmod(node_hash, n_inner)
        )
        n_pairs = when(col("apart"), n_outer + n_inner).otherwise(n_outer)
        assigned = labeled.join(self._store(buckets.where(n_outer > 0)), "bucket")
        assigned = assigned.withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        tile_id = xxhash64(
            "bucket", least(block_id, "other"), greatest(block_id, "other")
        )
        # Tiles also compare texts within a block, so only single-block buckets need a self-pair.
        paired = assigned.where((block_id != col("other")) | (n_outer + n_inner == 1))
        return paired.select(tile_id.alias("tile"), "node", "root")

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by members matching ``condition``."""
        return ceil(
            F.sum(when(condition, _text_weight()).otherwise(0)) / self._block_texts
        )

    def _components(self, tiles: DataFrame) -> DataFrame:
        """Find connected components of the ``root`` values linked by matches within each tile."""
        rows = tiles.join(self._texts, "node").select("tile", "root", "text")
        find_edges = partial(_link_tiles, similarity=self._similarity)
        edges = map_blocks(rows, find_edges, "one long, other long", together="tile")
        return find_component_roots(edges, self._store)


def _build_tiles(groups: DataFrame) -> DataFrame:
    """Build one tile per distinct set of ``nodes``, since similar texts share many buckets."""
    node_sets = groups.where("size(nodes) > 1").select(
        sort_array("nodes").alias("nodes")
    )
    tiles = node_sets.distinct().withColumn("tile", xxhash64("nodes"))
    return tiles.select("tile", explode("nodes").alias("node")).withColumn(
        "root", col("node")
    )


def _labelled_shingles(block: pa.RecordBatch, width: int) -> dict:
    shingles = Shingles.of(block["text"], width)
    nodes = block["node"].take(parent_indices(np.diff(shingles.bounds)))
    return {"node": nodes, "shingle": shingles.labelled.view(np.int64)}


def _link_tiles(block: pa.RecordBatch, similarity: Similarity) -> dict:
    """Return the edges of a spanning forest for each tile.

    Two texts are aligned only if they share enough shingles and are not already connected.
    """
    shingles = Shingles.of(block["text"], similarity.shingle_words)
    sequences = np.split(shingles.plain, shingles.bounds[1:-1])
    tile_offsets = np.append(
        np.flatnonzero(run_starts(block["tile"].to_numpy())), len(block)
    )
    edges = {"one": [], "other": []}
    for start, stop in itertools.pairwise(tile_offsets):
        offsets = shingles.bounds[start : stop + 1]
        texts = sequences[start:stop]
        counts = np.diff(offsets)
        roots = block["root"].to_numpy()[start:stop].copy()
        min_matches = np.ceil(
            np.add.outer(counts, counts) * similarity.share_of_both
        ).astype(int)
        is_candidate = (
            count_shared_shingles(shingles.labelled[offsets[0] : offsets[-1]], counts)
            >= min_matches
        )
        for i in range(1, len(counts)):
            for j in np.flatnonzero(is_candidate[i, :i] & (roots[:i] != roots[i])):
                disconnected = roots[i] != roots[j]
                if disconnected and has_common_subsequence(
                    texts[i], texts[j], int(min_matches[i, j])
                ):
                    edges["one"].append(roots[i])
                    edges["other"].append(roots[j])
                    roots[roots == roots[i]] = roots[j]
    return edges
