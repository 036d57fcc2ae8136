-- Kept averages breaking an average rule, one row per average and rule.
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
checks AS (
    SELECT symbol, "MA_type", start,
        TRY_CAST(regexp_extract("MA_type", '^([0-9]+)_MA_data$', 1) AS INTEGER) AS n, *
    FROM kept_averages
),
flags AS (
    SELECT symbol, "MA_type", start,
        coalesce(real_data_count + filled_data_count <> window_data_count
                 OR count_of_vwap > real_data_count, false) AS r_counts,
        coalesce(epoch_us("end") - epoch_us(start) <> CAST(n AS BIGINT) * 1000000
                 OR window_data_count > n OR window_data_count < 1, false) AS r_window,
        coalesce((count_of_vwap > 0 AND abs(CAST(sma_value AS DECIMAL(20,8)) * count_of_vwap - CAST(sum_of_vwap AS DECIMAL(20,8))) > 0.005 * count_of_vwap)
                 OR (count_of_vwap = 0 AND (sma_value <> 0 OR sum_of_vwap <> 0)), false) AS r_sma
    FROM checks
)
SELECT symbol, "MA_type", start, 'counts' AS rule FROM flags WHERE r_counts
UNION ALL SELECT symbol, "MA_type", start, 'window' FROM flags WHERE r_window
UNION ALL SELECT symbol, "MA_type", start, 'sma' FROM flags WHERE r_sma
