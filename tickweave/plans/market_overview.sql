-- Instruments above, below and at their previous close at the end of every session minute, per
-- board, and the money traded in that minute.
WITH feed_parsed AS (
    SELECT line_id, received_at, raw, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw::JSON END END AS j FROM feed_lines
),
feed_env AS (
    SELECT line_id, received_at, raw, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.event') AS event,
           CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS d,
           json_extract_string(j, '$.id') AS channel_id, json_extract_string(j, '$.channel') AS channel
    FROM feed_parsed
),
feed_fields AS (
    SELECT line_id, received_at, raw, is_object, event, d IS NOT NULL AS has_data,
           channel_id, channel,
           json_extract_string(d, '$.symbol') AS symbol, json_extract_string(d, '$.type') AS type,
           json_extract_string(d, '$.exchange') AS exchange, json_extract_string(d, '$.market') AS market,
           CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(d, '$.price') AS DOUBLE) END AS price, CASE WHEN json_type(d, '$.size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.size') AS BIGINT) END AS size,
           CASE WHEN json_type(d, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(d, '$.bid') AS DOUBLE) END AS bid, CASE WHEN json_type(d, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(d, '$.ask') AS DOUBLE) END AS ask,
           CASE WHEN json_type(d, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.volume') AS BIGINT) END AS volume, CASE WHEN json_type(d, '$.isClose') = 'BOOLEAN' THEN CAST(json_extract_string(d, '$.isClose') AS BOOLEAN) END AS is_close,
           json_extract_string(d, '$.serial') AS serial,
           CASE WHEN regexp_full_match(json_extract_string(d, '$.time'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(d, '$.time') AS BIGINT) END AS micros
    FROM feed_env
),
feed_classified AS (
    SELECT f.*, w.partition_no,
           CASE WHEN NOT f.is_object THEN 'malformed'
                WHEN f.event IS NULL OR f.event <> 'data' THEN 'control'
                WHEN NOT f.has_data THEN 'no_payload'
                WHEN f.symbol IS NULL OR f.micros IS NULL THEN 'rejected'
                WHEN w.symbol IS NULL THEN 'unwatched'
                ELSE 'accepted' END AS outcome
    FROM feed_fields f LEFT JOIN (SELECT DISTINCT symbol, 0 AS partition_no FROM instruments) w ON w.symbol = f.symbol
),
closes AS (
    SELECT symbol, trade_date, max(close_price) AS close_price
    FROM prior_closes GROUP BY symbol, trade_date
),
feed_ticks AS (
    SELECT f.line_id, f.raw, f.partition_no, f.symbol, f.type, f.exchange, f.market, f.price, f.size,
           f.bid, f.ask, f.volume, f.is_close, f.serial, f.micros,
           make_timestamp(f.micros) AS event_time, f.channel_id, f.channel,
           c.close_price AS yesterday_price,
           (DATE '1970-01-01' + CAST((CASE WHEN (f.micros + 28800000000) >= 0 THEN (f.micros + 28800000000) // 86400000000 ELSE -((-(f.micros + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date
    FROM feed_classified f
    LEFT JOIN closes c ON c.symbol = f.symbol
        AND c.trade_date = (DATE '1970-01-01' + CAST((CASE WHEN (f.micros + 28800000000) >= 0 THEN (f.micros + 28800000000) // 86400000000 ELSE -((-(f.micros + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER))
    WHERE f.outcome = 'accepted'
),
trades AS (
    SELECT symbol, trade_date AS session_date, date_trunc('minute', event_time) AS minute,
           event_time, TRY_CAST(serial AS BIGINT) AS serial, line_id, price, size, raw,
           yesterday_price AS close
    FROM feed_ticks WHERE type <> 'heartbeat' AND price > 0
),
minutes AS (
    SELECT session_date, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
    FROM trades GROUP BY session_date
),
listed AS (SELECT DISTINCT symbol, board FROM instruments),
last_trades AS (
    SELECT m.session_date, m.minute, t.symbol, t.price, t.close
    FROM minutes m JOIN trades t ON t.session_date = m.session_date AND t.minute <= m.minute
    QUALIFY row_number() OVER (PARTITION BY m.session_date, m.minute, t.symbol
        ORDER BY t.event_time DESC, t.serial DESC NULLS LAST, t.line_id DESC) = 1
),
money AS (
    SELECT session_date, minute, board, sum(price * coalesce(size, 0)) AS turnover
    FROM (SELECT DISTINCT ON (raw) * FROM trades) JOIN listed USING (symbol) GROUP BY ALL
)
SELECT m.session_date, m.minute, i.board,
       count(*) FILTER (WHERE l.close > 0 AND l.price > l.close) AS advancing,
       count(*) FILTER (WHERE l.close > 0 AND l.price < l.close) AS declining,
       count(*) FILTER (WHERE l.close > 0 AND l.price = l.close) AS unchanged,
       count(*) FILTER (WHERE l.close IS NULL OR l.close <= 0) AS unrated,
       coalesce(max(y.turnover), 0) AS turnover
FROM minutes m CROSS JOIN listed i
LEFT JOIN last_trades l ON l.session_date = m.session_date AND l.minute = m.minute AND l.symbol = i.symbol
LEFT JOIN money y ON y.session_date = m.session_date AND y.minute = m.minute AND y.board = i.board
GROUP BY ALL
