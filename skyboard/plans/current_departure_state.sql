-- Latest row per departure flight id by snapshot time, then snapshot id, then position.
SELECT f.snapshot_id, f.seq, s.snapshot_ts, s.hub, f.* EXCLUDE (snapshot_id, seq)
FROM feed_departures f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
WHERE f.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.snapshot_ts DESC, f.snapshot_id DESC, f.seq DESC) = 1
