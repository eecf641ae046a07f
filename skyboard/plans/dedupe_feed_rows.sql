-- Copies of (snapshot_id, seq) counted once; per snapshot and id only the greatest seq stays.
WITH once AS (
    SELECT 'arrival' AS direction, snapshot_id, seq, any_value(id) AS id, count(*) AS copies
    FROM feed_arrivals GROUP BY snapshot_id, seq
    UNION ALL
    SELECT 'departure' AS direction, snapshot_id, seq, any_value(id) AS id, count(*) AS copies
    FROM feed_departures GROUP BY snapshot_id, seq
)
SELECT direction, snapshot_id, seq, id, copies
FROM once
QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY direction, snapshot_id, id)
