"""Split the trade log into typed trades and quarantined messages."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.functions import aliased_columns
from wickline.operators.trade_messages import (
    get_accepted_trades,
    validate_trades,
    get_rejected_trades,
)
from wickline.sources.files import HadoopPath, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedLog:
    """The accepted and rejected records, as written, and the message count for each outcome."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def validate_trade_log(
    log: DataFrame, path: str, timestamp_mode: str = "cut"
) -> ValidatedLog:
    """Write typed trades to ``path/status=accepted`` and the rest to ``path/status=rejected``.

    A single write produces both partitions, so each payload is parsed once. The accepted count
    and the rejected count per reason are written to ``path/_counts.json``.
    """
    validated = write_table(
        validate_trades(log, timestamp_mode), path, "status", replace=True
    )
    counts = dict(
        validated.groupBy(*aliased_columns(outcome="coalesce(reason, status)"))
        .count()
        .collect()
    )
    HadoopPath(log.sparkSession, f"{path}/_counts.json").write_line(json.dumps(counts))
    logger.info("trade log validated: %s", counts)
    return ValidatedLog(
        get_accepted_trades(validated), get_rejected_trades(validated), counts
    )
