"""Format a chat log as training text, dropping conversations that are prefixes of others.

A service that logs every request stores the full history each time, so one chat appears as many
conversations, each a prefix of the next. Training on all of them would duplicate the early turns.
A rolling hash identifies every prefix of every conversation. A conversation whose full hash matches
a proper prefix is a partial snapshot, and is removed with an anti-join before rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    floor,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wickline.llm.blocks import sanitized_text
from wickline.llm.tables import (
    LAST_ID,
    Store,
    materialize_table,
    with_prefix_scans,
    scratch_tables,
)
from wickline.operators.joins import lookup_join

PART_TURNS = 4096
UNKNOWN_ROLE = "unknown"
# ``stretch`` identifies a range of turn numbers. Each range is one chunk, or several if skewed.
_TURN_RANGE_KEY = ["conv_id", "stretch"]
_CHUNK_KEY = ["conv_id", "chunk"]
_TIE_KEY = ["conv_id", "turn", "role"]
_SORT_COLUMNS = ["turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Deduplicate and render a chat log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``text`` and ``trained_spans``, the code point
    ranges of each trained turn's text and end delimiter. Each conversation produces one row, unless
    its turn numbers cross a multiple of ``part_turns`` or it has more turns than that. In that case
    it is split into chunks of up to roughly ``part_turns`` turns to bound task memory, even if all
    turns share one number. ``first_turn`` is the number of turns preceding the chunk.

    Conversations are compared by their sequence of roles and texts. Prefixes of other conversations
    are dropped, and among duplicates the lowest ``conv_id`` is kept. Duplicate rows count once.
    Turns with the same number are ordered by role, then by text digest; null turn numbers sort
    last. A null role becomes ``unknown`` and null text becomes an empty string. Rows with a null
    ``conv_id`` are dropped, as are all other columns. Empty input produces empty output.
    """
    turn = coalesce(col("turn").cast("long"), lit(LAST_ID))
    turns = log.where("conv_id IS NOT NULL").select(
        "conv_id",
        floor(turn / part_turns).alias("stretch"),
        turn.alias("turn"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        unhex(sha2(sanitized_text(), 256)).alias("digest"),
        sanitized_text(),
    )
    with scratch_tables(log.sparkSession, "prefixes") as store:
        distinct_turns = store(
            turns.groupBy(*_TURN_RANGE_KEY, *_SORT_COLUMNS).agg(
                count("*").alias("copies")
            )
        )
        ties = materialize_table(_count_skewed_ties(distinct_turns, part_turns), "ties")
        chunks = _deduplicate_conversations(
            _with_chunk(distinct_turns, ties, part_turns), store
        )
    turns = _with_chunk(turns, ties, part_turns)
    # Only skewed ranges can hold many duplicates, so deduplicate them before shuffling by chunk.
    turns = turns.where("NOT crowded").union(turns.where("crowded").distinct())
    return _render_turns(
        turns.join(chunks, _CHUNK_KEY).repartition(*_CHUNK_KEY).distinct(), template
    )


def _count_skewed_ties(turns: DataFrame, part_turns: int) -> DataFrame:
    """Count the tied and preceding turns for each turn number and role within skewed ranges."""
    range_sizes = turns.groupBy(_TURN_RANGE_KEY).agg(F.sum("copies").alias("size"))
    skewed_turns = lookup_join(
        turns, range_sizes.where(col("size") > part_turns), _TURN_RANGE_KEY
    )
    ties = skewed_turns.groupBy("stretch", *_TIE_KEY).agg(count("*").alias("tied"))
    running_count = F.sum("tied").over(
        Window.partitionBy(_TURN_RANGE_KEY).orderBy("turn", "role")
    )
    return ties.select(
        *_TIE_KEY, "tied", (running_count - col("tied")).alias("earlier")
    )


def _with_chunk(turns: DataFrame, ties: DataFrame, part_turns: int) -> DataFrame:
    """Add the skew flag ``crowded`` and a ``chunk`` key that increases with turn order.

    Digests are uniformly distributed, so their leading bytes approximate a turn's position among
    tied turns without sorting them in a single task.
    """
    quantile = conv(F.hex(substring("digest", 1, 6)), 16, 10).cast("long") / 2**48
    bucket = floor((col("earlier") + floor(quantile * col("tied"))) / part_turns)
    chunk = struct("stretch", coalesce(bucket, lit(0)).alias("piece"))
    return lookup_join(turns, ties, _TIE_KEY, "left").select(
        *turns.columns, chunk.alias("chunk"), isnotnull("tied").alias("crowded")
    )


def _deduplicate_conversations(turns: DataFrame, store: Store) -> DataFrame:
    """Drop duplicate and prefix conversations; return the remaining chunks with ``first_turn``."""
    indexed = with_prefix_scans(
        turns.withColumn("one", lit(1)), "conv_id", _SORT_COLUMNS, place=("sum", "one")
    )
    # A prefix hash is the XOR of its turns' 128-bit hashes, which include each turn's position.
    hash_cols = {
        name: xxhash64(lit(name), "place", "role", "digest") for name in ("high", "low")
    }
    hashed = store(
        indexed.withColumns(hash_cols).select(*_CHUNK_KEY, "place", *hash_cols)
    )
    rolling_hashes = with_prefix_scans(
        hashed,
        "conv_id",
        ["place"],
        high_before=("xor", "high"),
        low_before=("xor", "low"),
    )
    dedup_key = ["length", "high", "low"]
    prefixes = (
        rolling_hashes.select("place", "high_before", "low_before")
        .toDF(*dedup_key)
        .distinct()
    )
    deduplicated = (
        hashed.groupBy("conv_id")
        .agg(
            count("*").alias("length"),
            *(bit_xor(name).alias(name) for name in hash_cols),
        )
        .groupBy(dedup_key)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(prefixes, dedup_key, "anti")
    )
    chunks = hashed.groupBy(_CHUNK_KEY).agg(F.min("place").alias("first_turn"))
    return materialize_table(
        chunks.join(deduplicated, "conv_id", "semi"), "conversations"
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    running_window = Window.partitionBy(_CHUNK_KEY).orderBy(_SORT_COLUMNS)
    with_offsets = turns.withColumn(
        "end", F.sum(length(header) + length(body)).over(running_window)
    )
    rendered_turns = sort_array(
        collect_list(struct("end", concat(header, body).alias("piece")))
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    trained_span = when(col("role") == template.trained_role, span)
    chunks = with_offsets.groupBy(*_CHUNK_KEY, "first_turn").agg(
        count("*").alias("n_turns"),
        array_join(rendered_turns["piece"], "").alias("text"),
        sort_array(collect_list(trained_span)).alias("trained_spans"),
    )
    return chunks.drop("chunk")
