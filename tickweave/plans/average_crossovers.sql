-- Ends at which the 5-second average crosses the 15-second average, per symbol and local day.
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
kept_averages AS (
    SELECT * FROM avg_decoded
    WHERE is_object AND symbol IS NOT NULL AND "MA_type" IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "MA_type", start
                               ORDER BY "current_time" DESC NULLS LAST, "offset" DESC) = 1
),
pairs AS (
    SELECT symbol, "end",
           max(sma_value) FILTER (WHERE "MA_type" = '5_MA_data') AS sma_5,
           max(sma_value) FILTER (WHERE "MA_type" = '15_MA_data') AS sma_15
    FROM kept_averages WHERE count_of_vwap > 0 GROUP BY symbol, "end"
),
diffs AS (
    SELECT *, sma_5 - sma_15 AS d, (DATE '1970-01-01' + CAST((CASE WHEN (epoch_us("end") + 28800000000) >= 0 THEN (epoch_us("end") + 28800000000) // 86400000000 ELSE -((-(epoch_us("end") + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS day
    FROM pairs WHERE sma_5 IS NOT NULL AND sma_15 IS NOT NULL AND sma_5 - sma_15 <> 0
),
signed AS (
    SELECT *, lag(sign(d)) OVER (PARTITION BY symbol, day ORDER BY "end") AS prev FROM diffs
)
SELECT symbol, "end", CASE WHEN d > 0 THEN 'up' ELSE 'down' END AS direction, sma_5, sma_15
FROM signed WHERE prev IS NOT NULL AND sign(d) <> prev
