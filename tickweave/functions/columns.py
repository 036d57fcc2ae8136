"""Column expressions for JSON checks, event time, trading dates, prices and ordering.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation
and behaves identically in batch and streaming plans.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The market's zone is a fixed UTC+08:00 offset (no daylight saving).
MARKET_OFFSET_SECONDS = 8 * 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_LIMIT = 9_000_000_000_000_000_000


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text is a complete JSON object, False for anything else (never NULL)."""
    return F.coalesce(F.json_object_keys(col_or(text)).isNotNull(), F.lit(False))


CORRUPT_FIELD = "_corrupt_record"


def decode_json(df: DataFrame, text_col: str, schema: T.StructType,
                alias: str = "_j", flag: str = "_is_object") -> DataFrame:
    """Decode a JSON text column once into struct ``alias`` and a never-NULL ``flag`` that
    says whether the text is a JSON object.

    Decoding is permissive: a field of the wrong type becomes NULL, the other fields survive.
    The struct is produced by a one-element generator, which keeps later filters on its
    fields from being pushed below it and re-parsing the text once per referenced field.
    Text that fails to parse, or is not an object, leaves every field NULL and its raw text in
    a corrupt-record field; a record that is an object but only has a mistyped field looks
    the same, so only those rare rows are checked again with ``json_object_keys``.
    """
    with_corrupt = T.StructType(list(schema.fields)
                                + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])
    parsed = F.from_json(text_col, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    out = df.select("*", F.explode(F.array(parsed)).alias(alias))
    j = F.col(alias)
    any_field = F.lit(False)
    for name in schema.fieldNames():
        any_field = any_field | j[name].isNotNull()
    is_object = (F.when(j.isNull(), F.lit(False))
                 .when(j[CORRUPT_FIELD].isNull() | any_field, F.lit(True))
                 .otherwise(is_json_object(text_col)))
    return out.withColumn(flag, is_object)


def digits_to_micros(text: Column | str) -> Column:
    """Epoch microseconds from an integer JSON token or a string of digits, else NULL.

    ``time`` is decoded as text, so both ``1772413203898483`` and ``"1772413203898483"``
    arrive as digits. Times before 1970 have a minus sign. Floats and other text are rejected,
    and so are times too near the 64-bit limit for date arithmetic.
    """
    t = col_or(text)
    micros = F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("long"))
    return F.when(F.abs(micros) <= MICROS_LIMIT, micros)


def text_field(json_text: Column | str, path: str, value: Column) -> Column:
    """``value`` decoded from a text field at ``path`` (such as ``$.data.symbol``), or NULL
    where the JSON holds a number, flag, list or object there (which the JSON reader turns
    into text). Only records that look as if they held one are parsed again for its type.
    """
    text, name = col_or(json_text), path.rsplit(".", 1)[1]
    found = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))
    return (F.when(~text.rlike(rf'"{name}"\s*:\s*[-0-9tf\[{{]'), value)
            .when(found == "STRING", value))


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` rounded half up (away from zero), computed in exact integers."""
    scale = 10 ** digits
    twice = (F.abs(total).cast("decimal(28,10)") * F.lit(2 * scale).cast("decimal(8,0)")
             + count.cast("decimal(12,0)"))
    whole = F.call_function("div", twice, (count * 2).cast("decimal(13,0)"))
    return F.when(total < 0, -whole).otherwise(whole).cast("double") / F.lit(float(scale))


def micros_to_timestamp(micros: Column | str) -> Column:
    return F.timestamp_micros(col_or(micros))


def timestamp_to_micros(ts: Column | str) -> Column:
    """Epoch microseconds of an instant (the heartbeat ``time`` field)."""
    return F.unix_micros(col_or(ts))


def iso_to_millis(text: Column | str) -> Column:
    """Epoch milliseconds from ISO-8601 text with a zone offset; NULL when unparseable."""
    return F.unix_millis(col_or(text).try_cast("timestamp"))


def millis_to_iso(millis: Column | str, zone: str = "+08:00") -> Column:
    """ISO-8601 text with milliseconds and the given zone offset from epoch milliseconds
    (rendered in a UTC session, the library's default)."""
    local = F.from_utc_timestamp(F.timestamp_millis(col_or(millis)), zone)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(zone))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a 64-bit integer column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_second(ts: Column | str) -> Column:
    """Whole epoch second holding an instant (floor, also before 1970)."""
    return floor_div(F.unix_micros(col_or(ts)), MICROS_PER_SECOND)


def local_date(ts: Column | str, offset_seconds: int = MARKET_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant in a fixed-offset zone, independent of the session zone."""
    micros = F.unix_micros(col_or(ts)) + F.lit(offset_seconds * MICROS_PER_SECOND)
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def local_minute_start(ts: Column | str, offset_seconds: int = MARKET_OFFSET_SECONDS) -> Column:
    """Start of the local-zone minute holding an instant."""
    step = 60 * MICROS_PER_SECOND
    shift = offset_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col_or(ts)) + F.lit(shift)
    return F.timestamp_micros(floor_div(micros, step) * F.lit(step) - F.lit(shift))


def local_time_label(ts: Column | str, offset_seconds: int = MARKET_OFFSET_SECONDS) -> Column:
    """'HH:mm:ss' of an instant in the market zone (chart axis labels)."""
    micros = F.unix_micros(col_or(ts)) + F.lit(offset_seconds * MICROS_PER_SECOND)
    s = F.pmod(floor_div(micros, MICROS_PER_SECOND), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", floor_div(s, 3600).cast("int"),
                           floor_div(F.pmod(s, F.lit(3600)), 60).cast("int"),
                           F.pmod(s, F.lit(60)).cast("int"))


def percent_change(price: Column, reference: Column, digits: int | None = 2) -> Column:
    """(price - reference) / reference * 100 rounded half up; 0 when reference is NULL or 0."""
    raw = F.try_divide((price - reference) * F.lit(100.0), reference)
    value = F.round(raw, digits) if digits is not None else raw
    return F.when(reference.isNull() | (reference == 0), F.lit(0.0)).otherwise(value)


def is_trade(type_col: Column | str = "type") -> Column:
    """Trade predicate: a type that is neither NULL nor 'heartbeat' (NULL type is no trade)."""
    t = col_or(type_col)
    return F.coalesce(t != F.lit("heartbeat"), F.lit(False))


def is_heartbeat(type_col: Column | str = "type") -> Column:
    t = col_or(type_col)
    return F.coalesce(t == F.lit("heartbeat"), F.lit(False))


# Tick ordering key: (event time, non-trades before trades, serial as a number with
# non-numeric serials lowest) packed into one DECIMAL(38,0). A single fixed-width key keeps
# max_by inside a hash aggregate and lets partial aggregation run before the shuffle. Groups
# never span a local midnight, so the time within the day orders them and never overflows.
_SERIAL_SHIFT = 2 ** 63 + 1          # maps any 64-bit serial into [1, 2^64]
_TRADE_BIT = 2 ** 64                 # trades sort after non-trades at the same instant
_TIME_SCALE = 10 ** 20               # > 2^65, so lower parts never carry into the time


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def tick_order_key(event_time: Column | str = "event_time", serial: Column | str = "serial",
                   trade: Column | None = None) -> Column:
    trade = is_trade() if trade is None else trade
    dec = "decimal(38,0)"
    serial_num = col_or(serial).try_cast("long")
    serial_part = F.coalesce(serial_num.cast(dec) + _dec(_SERIAL_SHIFT), _dec(0))
    trade_part = F.when(trade, _dec(_TRADE_BIT)).otherwise(_dec(0))
    in_day = F.pmod(F.unix_micros(col_or(event_time))
                    + F.lit(MARKET_OFFSET_SECONDS * MICROS_PER_SECOND), F.lit(MICROS_PER_DAY))
    time_part = in_day.cast(dec) * _dec(_TIME_SCALE)
    return (time_part + trade_part + serial_part).cast(dec)


def version_key(current_time: Column | str = "current_time",
                offset: Column | str = "offset") -> Column:
    """Record version order: latest current_time (NULL lowest), then highest offset."""
    dec = "decimal(38,0)"
    ct = F.coalesce(F.unix_micros(col_or(current_time)), F.lit(-(2 ** 62)))
    return (ct.cast(dec) * _dec(10 ** 19) + col_or(offset).cast(dec)).cast(dec)


def ma_length(ma_type: Column | str = "MA_type") -> Column:
    """N from an average label such as '15_MA_data'."""
    return F.regexp_extract(col_or(ma_type), r"^([0-9]+)_MA_data$", 1).try_cast("int")


def ma_label(length: Column) -> Column:
    return F.concat(length.cast("string"), F.lit("_MA_data"))
