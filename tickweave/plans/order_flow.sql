-- Size traded on rising and falling prices: each trade takes the direction of the last change
-- of price up to it on its day.
WITH records AS (
    SELECT "partition", "offset", ingest_time, value
    FROM tick_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY value) = 1
),
parsed AS (
    SELECT *,
           CASE WHEN json_valid(value) THEN
               CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
    FROM records
),
fields AS (
    SELECT "partition", "offset", ingest_time,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.exchange') AS exchange,
           json_extract_string(j, '$.market') AS market,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
           CASE WHEN json_type(j, '$.size') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.size') AS BIGINT) END AS size,
           CASE WHEN json_type(j, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.bid') AS DOUBLE) END AS bid,
           CASE WHEN json_type(j, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.ask') AS DOUBLE) END AS ask,
           CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.volume') AS BIGINT) END AS volume,
           CASE WHEN json_type(j, '$.isContinuous') = 'BOOLEAN'
                THEN CAST(json_extract_string(j, '$.isContinuous') AS BOOLEAN) END AS is_continuous,
           json_extract_string(j, '$.serial') AS serial,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.channel') AS channel,
           CASE WHEN json_type(j, '$.yesterday_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.yesterday_price') AS DOUBLE) END AS yesterday_price,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.time'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) END AS micros,
           j IS NOT NULL AS is_object
    FROM parsed
),
trades AS (
    SELECT symbol, make_timestamp(micros) AS event_time, price, coalesce(size, 0) AS size,
           TRY_CAST(serial AS BIGINT) AS serial
    FROM (SELECT DISTINCT f.* EXCLUDE ("partition", "offset", ingest_time), r.value
          FROM fields f JOIN records r USING ("partition", "offset"))
    WHERE is_object AND symbol IS NOT NULL AND micros IS NOT NULL
      AND type <> 'heartbeat' AND price IS NOT NULL
),
steps AS (
    SELECT *, nullif(sign(price - lag(price) OVER day), 0) AS step
    FROM trades
    WINDOW day AS (PARTITION BY symbol, CAST(event_time + INTERVAL 8 HOUR AS DATE)
                   ORDER BY event_time, serial NULLS FIRST, price)
),
sided AS (
    SELECT *, last_value(step IGNORE NULLS) OVER (
        PARTITION BY symbol, CAST(event_time + INTERVAL 8 HOUR AS DATE) ORDER BY event_time, serial NULLS FIRST, price
        ROWS UNBOUNDED PRECEDING) AS side
    FROM steps
),
minutes AS (
    SELECT symbol, date_trunc('minute', event_time) AS minute,
           CAST(coalesce(sum(size) FILTER (WHERE side > 0), 0) AS BIGINT) AS buy_size,
           CAST(coalesce(sum(size) FILTER (WHERE side < 0), 0) AS BIGINT) AS sell_size,
           CAST(coalesce(sum(size) FILTER (WHERE side IS NULL), 0) AS BIGINT) AS undecided_size
    FROM sided GROUP BY ALL
)
SELECT *, CAST(buy_size - sell_size AS DOUBLE) / nullif(buy_size + sell_size, 0) AS imbalance
FROM minutes
