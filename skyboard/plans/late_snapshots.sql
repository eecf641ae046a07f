-- Snapshots with a newer snapshot of the same hub that landed earlier.
SELECT s.snapshot_id, s.hub, s.snapshot_ts, s.landed_at, count(*) AS newer_landed,
       CAST(trunc((epoch_us(s.landed_at) - epoch_us(s.snapshot_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM feed_snapshots s
JOIN feed_snapshots o ON o.hub = s.hub AND o.snapshot_ts > s.snapshot_ts AND o.landed_at < s.landed_at
GROUP BY s.snapshot_id, s.hub, s.snapshot_ts, s.landed_at
