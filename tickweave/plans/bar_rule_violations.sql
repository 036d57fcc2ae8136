-- Kept bars breaking a bar rule, one row per bar and rule.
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
checks AS (
    SELECT symbol, start,
        coalesce((real_data_count > 0 AND real_or_filled <> 'real')
                 OR ((real_data_count IS NULL OR real_data_count = 0) AND real_or_filled <> 'filled'), false) AS r_label,
        coalesce(size_per_sec = 0 AND vwap_price_per_sec <> 0, false) AS r_idle_vwap,
        coalesce((yesterday_price IS NOT NULL AND yesterday_price <> 0
                  AND abs(price_change_percentage - (vwap_price_per_sec - yesterday_price) / yesterday_price * 100.0) > 0.01)
                 OR ((yesterday_price IS NULL OR yesterday_price = 0) AND price_change_percentage <> 0), false) AS r_change,
        coalesce(epoch_us("end") - epoch_us(start) <> 1000000
                 OR last_data_time < start OR last_data_time >= "end", false) AS r_window,
        coalesce(size_per_sec > 2147483647 OR volume_till_now > 2147483647, false) AS r_overflow
    FROM kept_bars
)
SELECT symbol, start, 'label' AS rule FROM checks WHERE r_label
UNION ALL SELECT symbol, start, 'idle_vwap' FROM checks WHERE r_idle_vwap
UNION ALL SELECT symbol, start, 'change' FROM checks WHERE r_change
UNION ALL SELECT symbol, start, 'window' FROM checks WHERE r_window
UNION ALL SELECT symbol, start, 'overflow' FROM checks WHERE r_overflow
