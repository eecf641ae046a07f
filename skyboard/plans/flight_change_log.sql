-- Changes of status, gates, actual time or carousel between consecutive rows of each arrival flight.
WITH rows AS (
    SELECT DISTINCT f.snapshot_id, f.seq, f.id, s.snapshot_ts,
           f.status, f.gate, f.mod_gate, f.actualtime, f.baggage, f.claim1
    FROM feed_arrivals f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
    WHERE f.id IS NOT NULL
), paired AS (
    SELECT *,
           row_number() OVER w AS n,
           lag(status) OVER w AS p_status, lag(gate) OVER w AS p_gate, lag(mod_gate) OVER w AS p_mod_gate,
           lag(actualtime) OVER w AS p_actualtime, lag(baggage) OVER w AS p_baggage, lag(claim1) OVER w AS p_claim1
    FROM rows
    WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts, snapshot_id, seq)
)
SELECT id, snapshot_id, seq, field, snapshot_ts, old_value, new_value FROM (
    SELECT id, snapshot_id, seq, snapshot_ts, n, 'status' AS field, p_status AS old_value, status AS new_value FROM paired
    UNION ALL SELECT id, snapshot_id, seq, snapshot_ts, n, 'gate', p_gate, gate FROM paired
    UNION ALL SELECT id, snapshot_id, seq, snapshot_ts, n, 'mod_gate', p_mod_gate, mod_gate FROM paired
    UNION ALL SELECT id, snapshot_id, seq, snapshot_ts, n, 'actualtime', p_actualtime, actualtime FROM paired
    UNION ALL SELECT id, snapshot_id, seq, snapshot_ts, n, 'baggage', p_baggage, baggage FROM paired
    UNION ALL SELECT id, snapshot_id, seq, snapshot_ts, n, 'claim1', p_claim1, claim1 FROM paired
)
WHERE n > 1 AND old_value IS DISTINCT FROM new_value
