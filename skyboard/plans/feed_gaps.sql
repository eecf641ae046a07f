-- Consecutive snapshots of a hub more than 30 minutes apart.
WITH ordered AS (
    SELECT hub, snapshot_id, snapshot_ts,
           lag(snapshot_id) OVER w AS prev_id,
           lag(snapshot_ts) OVER w AS prev_ts
    FROM feed_snapshots
    WINDOW w AS (PARTITION BY hub ORDER BY snapshot_ts, snapshot_id)
)
SELECT hub, prev_id AS from_snapshot_id, snapshot_id AS to_snapshot_id,
       CAST(trunc((epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM ordered
WHERE prev_id IS NOT NULL AND epoch_us(snapshot_ts) - epoch_us(prev_ts) > 30 * 60 * 1000000
