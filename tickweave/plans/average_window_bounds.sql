-- First and last bar start inside every moving-average window of the final bars of bar_log.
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
avg_input AS (
    SELECT symbol, start, vwap_price_per_sec, size_per_sec, real_or_filled FROM kept_bars
),
avg_expanded AS (
    SELECT symbol, start, vwap_price_per_sec, size_per_sec, real_or_filled, i, sec - i AS ws,
           (vwap_price_per_sec IS NOT NULL AND size_per_sec IS NOT NULL AND size_per_sec <> 0) AS valid
    FROM (SELECT b.*, (CASE WHEN epoch_us(b.start) >= 0 THEN epoch_us(b.start) // 1000000 ELSE -((-epoch_us(b.start) + 999999) // 1000000) END) AS sec, unnest(range(15)) AS i FROM avg_input b)
),
avg_groups AS (
    SELECT symbol, ws,
           sum(CASE WHEN valid AND i < 5 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_5,
           count(*) FILTER (WHERE valid AND i < 5) AS cov_5,
           count(*) FILTER (WHERE i < 5) AS wdc_5,
           count(*) FILTER (WHERE i < 5 AND real_or_filled = 'real') AS real_5,
           count(*) FILTER (WHERE i < 5 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_5,
           min(start) FILTER (WHERE i < 5) AS first_5,
           max(start) FILTER (WHERE i < 5) AS last_5,
           sum(CASE WHEN valid AND i < 10 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_10,
           count(*) FILTER (WHERE valid AND i < 10) AS cov_10,
           count(*) FILTER (WHERE i < 10) AS wdc_10,
           count(*) FILTER (WHERE i < 10 AND real_or_filled = 'real') AS real_10,
           count(*) FILTER (WHERE i < 10 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_10,
           min(start) FILTER (WHERE i < 10) AS first_10,
           max(start) FILTER (WHERE i < 10) AS last_10,
           sum(CASE WHEN valid AND i < 15 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_15,
           count(*) FILTER (WHERE valid AND i < 15) AS cov_15,
           count(*) FILTER (WHERE i < 15) AS wdc_15,
           count(*) FILTER (WHERE i < 15 AND real_or_filled = 'real') AS real_15,
           count(*) FILTER (WHERE i < 15 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_15,
           min(start) FILTER (WHERE i < 15) AS first_15,
           max(start) FILTER (WHERE i < 15) AS last_15
    FROM avg_expanded
    GROUP BY symbol, ws
),
avg_lengths AS (
    SELECT symbol, ws, 5 AS n, s_5 AS s, cov_5 AS count_of_vwap, wdc_5 AS window_data_count, real_5 AS real_data_count, filled_5 AS filled_data_count, first_5 AS first_in_window, last_5 AS last_in_window FROM avg_groups WHERE wdc_5 > 0
    UNION ALL
    SELECT symbol, ws, 10 AS n, s_10 AS s, cov_10 AS count_of_vwap, wdc_10 AS window_data_count, real_10 AS real_data_count, filled_10 AS filled_data_count, first_10 AS first_in_window, last_10 AS last_in_window FROM avg_groups WHERE wdc_10 > 0
    UNION ALL
    SELECT symbol, ws, 15 AS n, s_15 AS s, cov_15 AS count_of_vwap, wdc_15 AS window_data_count, real_15 AS real_data_count, filled_15 AS filled_data_count, first_15 AS first_in_window, last_15 AS last_in_window FROM avg_groups WHERE wdc_15 > 0
),
averages_out AS (
    SELECT symbol, 'MA_data' AS type, CAST(n AS VARCHAR) || '_MA_data' AS "MA_type",
           make_timestamp(ws * 1000000) AS start, make_timestamp((ws + n) * 1000000) AS "end",
           CASE WHEN count_of_vwap = 0 THEN 0.0 ELSE CAST((CAST(replace(CAST(CAST(s AS DECIMAL(28,10)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + count_of_vwap * 10000000000) // (count_of_vwap * 20000000000) AS DOUBLE) / 100 END AS sma_value,
           coalesce(CAST(s AS DOUBLE), 0.0) AS sum_of_vwap,
           CAST(count_of_vwap AS BIGINT) AS count_of_vwap,
           CAST(window_data_count AS BIGINT) AS window_data_count,
           CAST(real_data_count AS BIGINT) AS real_data_count,
           CAST(filled_data_count AS BIGINT) AS filled_data_count, first_in_window, last_in_window
    FROM avg_lengths
)
SELECT symbol, "MA_type", start, "end", first_in_window, last_in_window, window_data_count
FROM averages_out
