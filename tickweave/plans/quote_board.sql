-- Current quote of every symbol from the final bars and averages of both topics.
WITH bar_values AS (
    SELECT "offset", CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM bar_log
),
bars AS (
    SELECT json_extract_string(j, '$.symbol') AS symbol,
           TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ) AS start,
           TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ) AS "end",
           TRY_CAST(json_extract_string(j, '$.vwap_price_per_sec') AS DOUBLE) AS vwap,
           TRY_CAST(json_extract_string(j, '$.size_per_sec') AS BIGINT) AS size,
           TRY_CAST(json_extract_string(j, '$.price_change_percentage') AS DOUBLE) AS change
    FROM bar_values
    WHERE json_extract_string(j, '$.symbol') IS NOT NULL
      AND TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY json_extract_string(j, '$.symbol'),
                     TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ)
        ORDER BY TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ) DESC NULLS LAST,
                 "offset" DESC) = 1
),
dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(start) + 28800000000) AS DATE) AS trade_date FROM bars
),
today AS (
    SELECT * FROM dated QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
),
quotes AS (
    SELECT symbol, any_value(trade_date) AS trade_date, max(start) AS last_start,
           arg_max("end", start) AS last_end,
           arg_max(vwap, start) FILTER (size > 0 AND vwap IS NOT NULL) AS price,
           max(start) FILTER (size > 0 AND vwap IS NOT NULL) AS price_start,
           arg_max(change, start) FILTER (size > 0 AND vwap IS NOT NULL) AS change_pct,
           max(vwap) FILTER (size > 0) AS high, min(vwap) FILTER (size > 0) AS low,
           CAST(coalesce(sum(size), 0) AS BIGINT) AS day_size
    FROM today GROUP BY symbol
),
average_values AS (
    SELECT "offset", CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM average_log
),
averages AS (
    SELECT json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.MA_type') AS ma_type,
           TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ) AS "end",
           TRY_CAST(json_extract_string(j, '$.sma_value') AS DOUBLE) AS sma
    FROM average_values
    QUALIFY row_number() OVER (
        PARTITION BY json_extract_string(j, '$.symbol'), json_extract_string(j, '$.MA_type'),
                     TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ)
        ORDER BY TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ) DESC NULLS LAST,
                 "offset" DESC) = 1
)
SELECT q.symbol, trade_date, last_start, price, price_start, change_pct, high, low, day_size,
       max(sma) FILTER (ma_type = '5_MA_data') AS sma_5,
       max(sma) FILTER (ma_type = '10_MA_data') AS sma_10,
       max(sma) FILTER (ma_type = '15_MA_data') AS sma_15
FROM quotes q LEFT JOIN averages a ON a.symbol = q.symbol AND a."end" = q.last_end
GROUP BY ALL
