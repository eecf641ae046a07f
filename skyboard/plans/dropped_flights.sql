-- Flights listed in a snapshot of a hub and missing from the hub's next snapshot.
WITH nexts AS (
    SELECT snapshot_id, hub, lead(snapshot_id) OVER (PARTITION BY hub ORDER BY snapshot_ts, snapshot_id) AS next_id
    FROM feed_snapshots
), arr AS (
    SELECT DISTINCT snapshot_id, id FROM feed_arrivals WHERE id IS NOT NULL
), dep AS (
    SELECT DISTINCT snapshot_id, id FROM feed_departures WHERE id IS NOT NULL
)
SELECT 'arrival' AS direction, n.hub, a.snapshot_id, n.next_id AS next_snapshot_id, a.id
FROM arr a JOIN nexts n ON a.snapshot_id = n.snapshot_id
WHERE n.next_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM arr b WHERE b.snapshot_id = n.next_id AND b.id = a.id)
UNION ALL
SELECT 'departure' AS direction, n.hub, d.snapshot_id, n.next_id AS next_snapshot_id, d.id
FROM dep d JOIN nexts n ON d.snapshot_id = n.snapshot_id
WHERE n.next_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dep b WHERE b.snapshot_id = n.next_id AND b.id = d.id)
