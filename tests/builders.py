"""Builders for small test inputs. All symbols, prices and malformed payloads are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Start of a one-hour daylight saving gap in the test session's time zone.
START = datetime(2025, 3, 9, 2, 0)
DAY = 86_400


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def trade(seq, seconds, price=100.0, **fields):
    """Build a trade feed row with ``received_at`` defaulting to the trade time."""
    row = dict(
        seq=seq,
        symbol="AAA",
        trade_time=at(seconds),
        price=price,
        size=1.0,
        exchange="V1",
    )
    return row | dict(trade_id=seq, received_at=at(seconds)) | fields


def trade_payload(seconds, price=100.0, **fields):
    """Build the JSON payload of a trade message."""
    timestamp = at(seconds).isoformat(timespec="microseconds")
    payload = dict(
        symbol="AAA",
        timestamp=f"{timestamp}+00:00",
        price=price,
        size=1.0,
        exchange="V1",
    )
    return json.dumps(payload | dict(ingestion_time=timestamp) | fields)


def message(offset, payload, **fields):
    """Build a trade log row."""
    row = dict(
        log_offset=offset,
        log_partition=0,
        topic="raw",
        msg_key="AAA",
        msg_value=payload,
    )
    return row | dict(log_time=at(offset)) | fields


def candle(seq, seconds, close=100.0, **fields):
    """Build a stored candle row with all four OHLC prices defaulting to ``close``."""
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    row = dict(
        seq=seq,
        symbol="AAA",
        window_start=at(seconds),
        window_end=at(seconds + 10),
        **prices,
    )
    return row | dict(volume=10.0, trade_count=1, stored_at=at(seconds + 12)) | fields


def candle_log_row(seq, payload, **fields):
    """Build a candle log row from a ``candle`` dict or a raw payload string."""
    if isinstance(payload, dict):
        body = {
            name: value
            for name, value in payload.items()
            if name not in ("seq", "stored_at")
        }
        payload = json.dumps(body, default=datetime.isoformat)
    row = dict(
        seq=seq,
        topic="processed",
        log_partition=seq % 2,
        log_offset=seq,
        msg_value=payload,
    )
    return row | dict(poll_error=None, polled_at=at(seq)) | fields


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def table(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write(path, rows, schema):
    """Write dict rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_stream_file(source_dir, rows, schema):
    """Atomically add a Parquet file to a streaming source directory."""
    name = f"part-{len(list(source_dir.glob('*.parquet')))}.parquet"
    write(source_dir / f"_{name}", rows, schema)
    (source_dir / f"_{name}").rename(source_dir / name)
