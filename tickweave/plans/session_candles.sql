-- Daily candles per symbol and local trading date from the kept one-second bars.
WITH bar_parsed AS (
    SELECT "offset", "partition", ingest_time, key, value, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
    FROM bar_log
),
bar_decoded AS (
    SELECT "offset", "partition", ingest_time, key, value, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.symbol') AS "symbol",
           json_extract_string(j, '$.type') AS "type",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ)) AS "start",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ)) AS "end",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ)) AS "current_time",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.last_data_time') AS TIMESTAMPTZ)) AS "last_data_time",
           CASE WHEN json_type(j, '$.real_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.real_data_count') AS BIGINT) END AS "real_data_count",
           CASE WHEN json_type(j, '$.filled_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.filled_data_count') AS BIGINT) END AS "filled_data_count",
           json_extract_string(j, '$.real_or_filled') AS "real_or_filled",
           CASE WHEN json_type(j, '$.vwap_price_per_sec') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.vwap_price_per_sec') AS DOUBLE) END AS "vwap_price_per_sec",
           CASE WHEN json_type(j, '$.size_per_sec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.size_per_sec') AS BIGINT) END AS "size_per_sec",
           CASE WHEN json_type(j, '$.volume_till_now') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.volume_till_now') AS BIGINT) END AS "volume_till_now",
           CASE WHEN json_type(j, '$.yesterday_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.yesterday_price') AS DOUBLE) END AS "yesterday_price",
           CASE WHEN json_type(j, '$.price_change_percentage') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.price_change_percentage') AS DOUBLE) END AS "price_change_percentage"
    FROM bar_parsed
),
kept_bars AS (
    SELECT * FROM bar_decoded
    WHERE is_object AND symbol IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, start
                               ORDER BY "current_time" DESC NULLS LAST, "offset" DESC) = 1
),
dated AS (
    SELECT *, (DATE '1970-01-01' + CAST((CASE WHEN (epoch_us(start) + 28800000000) >= 0 THEN (epoch_us(start) + 28800000000) // 86400000000 ELSE -((-(epoch_us(start) + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date,
           coalesce(size_per_sec > 0, false) AND vwap_price_per_sec IS NOT NULL AS traded
    FROM kept_bars
)
SELECT symbol, trade_date,
       arg_min(vwap_price_per_sec, start) FILTER (WHERE traded) AS open,
       max(vwap_price_per_sec) FILTER (WHERE traded) AS high,
       min(vwap_price_per_sec) FILTER (WHERE traded) AS low,
       arg_max(vwap_price_per_sec, start) FILTER (WHERE traded) AS close,
       CAST(sum(size_per_sec) FILTER (WHERE traded) AS BIGINT) AS traded_size,
       CAST(count(*) FILTER (WHERE traded) AS BIGINT) AS traded_seconds,
       CAST(count(*) FILTER (WHERE NOT traded) AS BIGINT) AS idle_seconds,
       min(start) FILTER (WHERE traded) AS first_trade_second,
       max(start) FILTER (WHERE traded) AS last_trade_second
FROM dated GROUP BY symbol, trade_date
HAVING count(*) FILTER (WHERE traded) > 0
