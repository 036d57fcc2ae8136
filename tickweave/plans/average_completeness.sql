-- Full, partial and trade-less published average windows per symbol, length and local day.
WITH avg_parsed AS (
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
accepted AS (
    SELECT * FROM avg_decoded
    WHERE is_object AND symbol IS NOT NULL AND "MA_type" IS NOT NULL AND start IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, "MA_type", start
                                 ORDER BY "current_time" DESC NULLS LAST, "offset" DESC) AS rn,
           TRY_CAST(regexp_extract("MA_type", '^([0-9]+)_MA_data$', 1) AS INTEGER) AS n,
           (DATE '1970-01-01' + CAST((CASE WHEN (epoch_us(start) + 28800000000) >= 0 THEN (epoch_us(start) + 28800000000) // 86400000000 ELSE -((-(epoch_us(start) + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date
    FROM accepted
)
SELECT symbol, "MA_type", trade_date,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS windows,
       CAST(count(*) FILTER (WHERE rn = 1 AND window_data_count = n) AS BIGINT) AS full,
       CAST(count(*) FILTER (WHERE rn = 1 AND window_data_count < n) AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE rn = 1 AND count_of_vwap = 0) AS BIGINT) AS no_trades,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS superseded
FROM ranked GROUP BY symbol, "MA_type", trade_date
