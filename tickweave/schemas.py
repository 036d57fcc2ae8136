"""Record schemas, defined once and shared by decoding, encoding and storage.

Counts and sizes are 64-bit so that values beyond 32 bits survive every round trip.
Numbers that arrive as JSON text on the wire (``time``, ``serial``) are read as strings and
validated afterwards, so one malformed field never loses the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, I, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(),
                     T.IntegerType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# A tick as published on the tick topic: the vendor's trade fields plus the previous close.
TICK_JSON = _struct([
    ("symbol", S), ("type", S), ("exchange", S), ("market", S),
    ("price", D), ("size", L), ("bid", D), ("ask", D), ("volume", L),
    ("isContinuous", B), ("time", S), ("serial", S), ("id", S), ("channel", S),
    ("yesterday_price", D),
])

# The vendor's trade payload inside a feed envelope.
TRADE_JSON = _struct([
    ("symbol", S), ("type", S), ("exchange", S), ("market", S),
    ("price", D), ("size", L), ("bid", D), ("ask", D), ("volume", L),
    ("isClose", B), ("time", S), ("serial", S),
])

# A vendor WebSocket message: {event, data{...}, id, channel}. A ``data`` that is a list, a
# scalar or missing decodes to NULL, so a non-NULL ``data`` means an object payload.
ENVELOPE_JSON = _struct([("event", S), ("data", TRADE_JSON), ("id", S), ("channel", S)])

# The fourteen fields of a one-second bar, in message order.
BAR_FIELDS = [
    ("symbol", S), ("type", S), ("start", TS), ("end", TS), ("current_time", TS),
    ("last_data_time", TS), ("real_data_count", L), ("filled_data_count", L),
    ("real_or_filled", S), ("vwap_price_per_sec", D), ("size_per_sec", L),
    ("volume_till_now", L), ("yesterday_price", D), ("price_change_percentage", D),
]
BAR = _struct(BAR_FIELDS)
BAR_COLUMNS = [name for name, _ in BAR_FIELDS]
# Times travel as ISO text with a zone offset; they are parsed after decoding.
BAR_JSON = _struct([(n, S if t == TS else t) for n, t in BAR_FIELDS])

# The twelve fields of a moving-average record, in message order.
AVERAGE_FIELDS = [
    ("symbol", S), ("type", S), ("MA_type", S), ("start", TS), ("end", TS),
    ("current_time", TS), ("sma_value", D), ("sum_of_vwap", D), ("count_of_vwap", L),
    ("window_data_count", L), ("real_data_count", L), ("filled_data_count", L),
]
AVERAGE = _struct(AVERAGE_FIELDS)
AVERAGE_COLUMNS = [name for name, _ in AVERAGE_FIELDS]
AVERAGE_JSON = _struct([(n, S if t == TS else t) for n, t in AVERAGE_FIELDS])

# Topic log layout: what a message broker hands to a consumer (plus the publisher's id).
TICK_LOG = _struct([("offset", L), ("partition", I), ("ingest_time", TS), ("key", S),
                    ("value", S), ("producer", S)])

# Record type tags carried in messages.
BAR_TYPE = "per_sec_data"
AVERAGE_TYPE = "MA_data"
HEARTBEAT_TYPE = "heartbeat"
HEARTBEAT_SERIAL = "heartbeat_serial"
