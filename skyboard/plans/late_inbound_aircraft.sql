-- Departures whose aircraft arrives less than 35 minutes before their published time, or after it.
WITH current AS (
    SELECT hub, snapshot_id FROM poll_snapshots
    QUALIFY row_number() OVER (PARTITION BY hub ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
), listed AS (
    SELECT 'arrival' AS direction, snapshot_id, seq, IATA, flightnumber, status, publishedTime, actualtime, aircraftInfo FROM poll_arrivals
    UNION
    SELECT 'departure', snapshot_id, seq, IATA, flightnumber, status, publishedTime, actualtime, aircraftInfo FROM poll_departures
), flights AS (
    SELECT hub, direction, seq, status, publishedTime, IATA || ' ' || flightnumber AS flight,
           CASE WHEN regexp_full_match(publishedTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(publishedTime, '%Y-%m-%d %H:%M:%S') END AS published,
           CASE WHEN regexp_full_match(actualtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actualtime, '%Y-%m-%d %H:%M:%S') END AS actual,
           CASE WHEN json_valid(aircraftInfo) THEN nullif(coalesce(
               json_extract_string(aircraftInfo, '$.tail_number'), json_extract_string(aircraftInfo, '$[0].tail_number')), '') END AS tail
    FROM listed JOIN current USING (snapshot_id)
), pairs AS (
    SELECT d.*, a.seq AS inbound_seq, a.flight AS inbound_flight, coalesce(a.actual, a.published) AS inbound_time
    FROM flights d JOIN flights a ON d.hub = a.hub AND d.tail = a.tail AND a.published < d.published
    WHERE d.direction = 'departure' AND a.direction = 'arrival' AND coalesce(a.status, '') <> 'Cancelled'
      AND coalesce(d.status, '') NOT IN ('OutGate', 'InAir', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY d.hub, d.seq ORDER BY a.published DESC, a.seq DESC) = 1
)
SELECT hub, seq, flight, publishedTime, tail AS tail_number, inbound_seq, inbound_flight, inbound_time,
       CAST(floor(epoch(inbound_time + INTERVAL 35 MINUTE - published) / 60) AS BIGINT) AS late_minutes
FROM pairs WHERE inbound_time + INTERVAL 35 MINUTE > published
