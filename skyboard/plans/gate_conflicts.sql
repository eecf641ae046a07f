-- Pairs of a hub's current flights that hold one gate at the same time, 45 minutes each, but for one aircraft's own.
WITH current AS (
    SELECT hub, snapshot_id FROM poll_snapshots
    QUALIFY row_number() OVER (PARTITION BY hub ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
), listed AS (
    SELECT 'arrival' AS direction, snapshot_id, seq, id, IATA, flightnumber, status, gate, mod_gate, publishedTime, actualtime, aircraftInfo
    FROM poll_arrivals
    UNION ALL
    SELECT 'departure', snapshot_id, seq, id, IATA, flightnumber, status, gate, mod_gate, publishedTime, actualtime, aircraftInfo
    FROM poll_departures
), flights AS (
    SELECT c.hub, f.* FROM listed f JOIN current c USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY direction, snapshot_id, coalesce(id, 'seq ' || seq) ORDER BY seq DESC) = 1
), held AS (
    SELECT hub, direction, seq, IATA || ' ' || flightnumber AS flight,
           coalesce(nullif(mod_gate, ''), gate) AS gate,
           coalesce(nullif(actualtime, ''), publishedTime) AS t_text,
           CASE WHEN json_valid(aircraftInfo) THEN nullif(coalesce(
               json_extract_string(aircraftInfo, '$.tail_number'), json_extract_string(aircraftInfo, '$[0].tail_number')), '') END AS tail
    FROM flights WHERE coalesce(status, '') <> 'Cancelled'
), timed AS (
    SELECT *, try_strptime(t_text, '%Y-%m-%d %H:%M:%S') AS t FROM held
    WHERE gate <> '' AND regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), uses AS (
    SELECT *, CASE direction WHEN 'arrival' THEN t ELSE t - INTERVAL 45 MINUTE END AS s,
           CASE direction WHEN 'arrival' THEN t + INTERVAL 45 MINUTE ELSE t END AS e
    FROM timed WHERE t IS NOT NULL
)
SELECT a.hub, a.direction AS first_direction, a.seq AS first_seq, b.direction AS second_direction, b.seq AS second_seq,
       a.gate, a.flight AS first_flight, b.flight AS second_flight,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM uses a JOIN uses b ON a.hub = b.hub AND a.gate = b.gate AND a.s < b.e AND b.s < a.e
WHERE (a.direction < b.direction OR (a.direction = b.direction AND a.seq < b.seq)) AND NOT coalesce(a.tail = b.tail, false)
