-- Lateness of arrivals per event hour.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
d AS (SELECT *, epoch_us(ingest_ts) / 1e6 - epoch_us(event_ts) / 1e6 AS delay FROM t)
SELECT date_trunc('hour', event_ts) AS hour, count(*)::BIGINT AS n_txns,
       count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) > 3600000000)::BIGINT AS n_late,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE ingest_ts > (SELECT max(event_ts) FROM t))::BIGINT AS n_after_window
FROM d GROUP BY 1
