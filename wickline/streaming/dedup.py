"""Deduplicate trades replayed by the feed, upstream of candle aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions import with_expressions
from wickline.functions.times import HOUR, MICROS_PER_SECOND, from_micros, to_micros
from wickline.operators.joins import lookup_join
from wickline.operators.replays import (
    REPLAY_SECONDS,
    DEDUP_CANDIDATE_SCHEMA,
    find_duplicate_fingerprints,
    replayed,
    get_dedup_candidates,
)
from wickline.session import cached
from wickline.sources.stores import AppendTable, PartitionedTable, read_existing
from wickline.streaming.service import Service

# Number of micro-batches whose dedup candidates are stored separately before being compacted.
RECENT_BATCHES = 16

_REMEMBERED = f"{DEDUP_CANDIDATE_SCHEMA}, batch bigint"
_TRADE = """
    seq bigint, symbol string, exchange string, trade_id bigint, trade_time timestamp_ntz,
    price double, size double, received_at timestamp_ntz"""


class TradeDedupService(Service):
    """Appends feed rows, dropping duplicates received within ``horizon`` seconds of a prior copy.

    ``dropDuplicatesWithinWatermark`` is unsuitable: its state eviction depends on micro-batch
    boundaries, and a duplicate does not refresh the TTL. Instead, candidates are partitioned by
    receipt time into slots of ``horizon`` seconds. Each micro-batch reads only its own and adjacent
    slots, filtered to its own trades. Slots the feed has moved past can safely be expired. The feed
    must arrive in ``seq`` order. Dropped duplicates are counted as ``replays``.
    """

    def __init__(
        self,
        feed: DataFrame,
        output_path: str,
        state_dir: str,
        horizon: int = REPLAY_SECONDS,
    ):
        if not 0 < horizon <= HOUR:
            raise ValueError(
                f"the horizon must be between 1 and {HOUR} seconds, not {horizon}"
            )
        super().__init__(feed.sparkSession, state_dir)
        self.feed = feed
        self.horizon = horizon
        self.table = AppendTable(self.spark, output_path, _TRADE)
        slot_sql = f"received_us DIV {horizon * MICROS_PER_SECOND}"
        self._slots = PartitionedTable(
            self.spark, f"{state_dir}/slots", _REMEMBERED, "slot", slot_sql
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "trades": self.feed.drop("conditions").writeStream.foreachBatch(
                self.process
            )
        }

    def process(self, feed: DataFrame, batch_id: int) -> None:
        """Append the deduplicated micro-batch and save all of its candidates to state."""
        if batch_id and batch_id % RECENT_BATCHES == 0:
            completed_batches = self._recent(RECENT_BATCHES).where(
                f"batch < {batch_id:d}"
            )
            self._slots.merge(completed_batches, DataFrame.unionByName, step=batch_id)
        with cached(feed):
            candidates = with_expressions(
                get_dedup_candidates(feed), batch=f"{batch_id:d}L"
            )
            all_candidates = candidates.unionByName(self.recall(candidates, batch_id))
            is_new = f"batch = {batch_id:d}"
            with (
                cached(find_duplicate_fingerprints(all_candidates)) as duplicate_keys,
                cached(
                    lookup_join(all_candidates, duplicate_keys, ["fingerprint"])
                ) as matches,
                cached(
                    replayed(matches, self.horizon).where(is_new).select("seq")
                ) as duplicates,
            ):
                # count() materializes the cache, so Spark picks the join strategy by actual size.
                self.tally(batch_id, {"replays": duplicates.count()})
                self.table.append(feed.join(duplicates, "seq", "left_anti"), batch_id)
            candidates.write.mode("overwrite").parquet(
                self._recent_folder(batch_id % RECENT_BATCHES)
            )

    def recall(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Return the state rows from earlier batches that ``candidates`` might duplicate."""
        horizon_us = self.horizon * MICROS_PER_SECOND
        lookup_times_sql = f"explode(array(received_us - {horizon_us}, received_us, received_us + {horizon_us}))"
        state = self._slots.read_touched(
            with_expressions(candidates, received_us=lookup_times_sql)
        )
        state = state.unionByName(self._recent(batch_id % RECENT_BATCHES))
        # The trade_time range is pushed down to the Parquet reader, which skips data outside it.
        bounds = candidates.selectExpr(
            to_micros("min(trade_time)"), to_micros("max(trade_time)")
        ).first()
        in_range = state.where(
            "trade_time BETWEEN {} AND {}".format(*map(from_micros, bounds))
        )
        return in_range.join(candidates, "fingerprint", "left_semi")

    def _recent(self, count: int) -> DataFrame:
        """Read the candidates from the first ``count`` batches since the last compaction."""
        return read_existing(
            self.spark, _REMEMBERED, *map(self._recent_folder, range(count))
        )

    def _recent_folder(self, turn: int) -> str:
        return f"{self.state_dir}/recent/{turn}"
