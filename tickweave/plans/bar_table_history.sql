-- Versions of a bar in offset order, as long as none before has a later current_time.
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
effective AS (
    SELECT * FROM bar_decoded b
    WHERE is_object AND symbol IS NOT NULL AND start IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bar_decoded e
          WHERE e.is_object AND e.symbol = b.symbol AND e.start = b.start AND e."offset" < b."offset"
            AND e."current_time" > coalesce(b."current_time", TIMESTAMP '0001-01-01'))
)
SELECT "symbol", "type", "start", "end", "current_time", "last_data_time", "real_data_count", "filled_data_count", "real_or_filled", "vwap_price_per_sec", "size_per_sec", "volume_till_now", "yesterday_price", "price_change_percentage", (DATE '1970-01-01' + CAST((CASE WHEN (epoch_us(start) + 28800000000) >= 0 THEN (epoch_us(start) + 28800000000) // 86400000000 ELSE -((-(epoch_us(start) + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date,
       "offset" AS source_offset, timezone('UTC', ingest_time) AS known_at,
       lead("offset") OVER (PARTITION BY symbol, start ORDER BY "offset") AS replaced_by
FROM effective
