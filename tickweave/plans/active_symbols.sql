-- Symbols of the kept bars and averages with their activity span and watchlist membership.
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
avg_parsed AS (
    SELECT "offset", "partition", ingest_time, key, value, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
    FROM average_log
),
avg_decoded AS (
    SELECT "offset", "partition", ingest_time, key, value, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.symbol') AS "symbol",
           json_extract_string(j, '$.type') AS "type",
           json_extract_string(j, '$.MA_type') AS "MA_type",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ)) AS "start",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ)) AS "end",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ)) AS "current_time",
           CASE WHEN json_type(j, '$.sma_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.sma_value') AS DOUBLE) END AS "sma_value",
           CASE WHEN json_type(j, '$.sum_of_vwap') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.sum_of_vwap') AS DOUBLE) END AS "sum_of_vwap",
           CASE WHEN json_type(j, '$.count_of_vwap') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.count_of_vwap') AS BIGINT) END AS "count_of_vwap",
           CASE WHEN json_type(j, '$.window_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.window_data_count') AS BIGINT) END AS "window_data_count",
           CASE WHEN json_type(j, '$.real_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.real_data_count') AS BIGINT) END AS "real_data_count",
           CASE WHEN json_type(j, '$.filled_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.filled_data_count') AS BIGINT) END AS "filled_data_count"
    FROM avg_parsed
),
kept_averages AS (
    SELECT * FROM avg_decoded
    WHERE is_object AND symbol IS NOT NULL AND "MA_type" IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "MA_type", start
                               ORDER BY "current_time" DESC NULLS LAST, "offset" DESC) = 1
),
b AS (SELECT symbol, count(*) AS n, min(start) AS s0, max(start) AS s1 FROM kept_bars GROUP BY symbol),
a AS (SELECT symbol, count(*) AS n, min(start) AS s0, max(start) AS s1 FROM kept_averages GROUP BY symbol)
SELECT coalesce(b.symbol, a.symbol) AS symbol, CAST(coalesce(b.n, 0) AS BIGINT) AS bar_windows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS average_windows,
       least(b.s0, a.s0) AS first_start, greatest(b.s1, a.s1) AS last_start,
       coalesce(b.symbol, a.symbol) IN (SELECT symbol FROM watchlist) AS watched
FROM b FULL OUTER JOIN a ON a.symbol = b.symbol
