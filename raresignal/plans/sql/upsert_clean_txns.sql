-- One row per txn_id from its latest delivery by ingest_ts.
SELECT DISTINCT ON (txn_id) txn_id, card_id, amount, "class", fold, event_ts, ingest_ts
FROM card_txns ORDER BY txn_id, ingest_ts DESC
