-- Live arrivals board at as_of 2026-03-15 15:00:00: each hub's current snapshot,
-- arrivals published that day, flattened, routed to halls, timed and numbered.
WITH current_snapshot AS (
    SELECT hub, snapshot_id FROM feed_snapshots
    WHERE snapshot_ts <= TIMESTAMP '2026-03-15 15:00:00'
    QUALIFY row_number() OVER (PARTITION BY hub ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
), listed AS (
    SELECT c.hub, f.*
    FROM feed_arrivals f JOIN current_snapshot c ON f.snapshot_id = c.snapshot_id
    QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, f.seq ORDER BY f.seq) = 1
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(publishedTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(publishedTime, '%Y-%m-%d %H:%M:%S') END AS published_ts,
           CASE WHEN regexp_full_match(customsAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(customsAt, '%Y-%m-%d %H:%M:%S') END AS customs_ts,
           CASE WHEN coalesce(actualtime, '') = '' THEN publishedTime ELSE actualtime END AS gate_time,
           CASE WHEN dep_airport_code IN ('AUH', 'DUB', 'SNN', 'AUA', 'BDA', 'NAS', 'YYC', 'YYZ', 'YEG', 'YHZ',
                                          'YUL', 'YOW', 'YVR', 'YYJ', 'YWG', 'SJU', 'STT')
                THEN 0 ELSE international END AS intl,
           CASE WHEN json_valid(aircraftInfo) AND json_type(aircraftInfo) = 'OBJECT' THEN CAST(aircraftInfo AS JSON)
                WHEN json_valid(aircraftInfo) AND json_type(aircraftInfo) = 'ARRAY' THEN json_extract(aircraftInfo, '$[0]')
           END AS plane
    FROM listed
), today AS (
    SELECT *,
           CASE WHEN regexp_full_match(gate_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(gate_time, '%Y-%m-%d %H:%M:%S') END AS gate_ts
    FROM timed
    WHERE CAST(published_ts AS DATE) = DATE '2026-03-15'
), clocked AS (
    SELECT *,
           CAST(trunc((epoch_us(gate_ts) - epoch_us(TIMESTAMP '2026-03-15 15:00:00')) / 1000000.0) AS BIGINT) AS s
    FROM today
)
SELECT hub,
       DATE '2026-03-15' AS service_date,
       CAST(row_number() OVER (PARTITION BY hub ORDER BY gate_ts NULLS LAST, seq) AS INTEGER) AS "index",
       IATA, flightnumber, airline, airportcode, dep_airport_code, city,
       CASE WHEN coalesce(gate, '') = '' THEN mod_gate ELSE gate END AS gate,
       CASE WHEN customs_ts IS NOT NULL THEN 'Customs ' || strftime(customs_ts, '%-I:%M %p')
            WHEN coalesce(status, '') = '' THEN mod_status ELSE status END AS status,
       incustoms, customsAt,
       intl AS international,
       coalesce(intl = 1, false) AS iab,
       coalesce(intl = 1, false)
           AND coalesce(IATA IN ('OS', 'DL', 'UA', 'SAB', 'CA', 'NH', 'SK', 'LX', 'SN', 'LH'), false) AS fis,
       coalesce(array_to_string(
           list_transform(
               list_filter(codeshare, lambda e: coalesce(e.IATA, '') <> '' AND coalesce(e.flightnumber, '') <> ''),
               lambda e: e.IATA || e.flightnumber),
           ', '), '') AS codeShares,
       plane ->> 'tail_number' AS tail_number,
       plane ->> 'aircraft_code' AS aircraft_code,
       CASE WHEN plane IS NOT NULL AND json_type(plane) = 'OBJECT'
            THEN 'https://www.flightradar24.com/' || IATA || flightnumber END AS tracking_url,
       array_to_string(list_sort(list_distinct(
           list_filter([baggage, claim, claim1, claim2, claim3], lambda v: coalesce(v, '') <> ''))), ',') AS baggage_claim,
       gate_time AS GateArrivalTime,
       CASE WHEN gate_ts IS NULL THEN NULL
            WHEN s > 0 AND abs(s) // 3600 > 0 THEN printf('in %dh %dm', abs(s) // 3600, (abs(s) // 60) % 60)
            WHEN s > 0 THEN printf('in %dm', (abs(s) // 60) % 60)
            WHEN abs(s) // 3600 > 0 THEN printf('%dh %dm ago', abs(s) // 3600, (abs(s) // 60) % 60)
            ELSE printf('%dm ago', (abs(s) // 60) % 60) END AS ArrivalInfo,
       strftime(gate_ts, '%-I:%M %p') AS ArrivalTime
FROM clocked
