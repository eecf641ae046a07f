-- Origin (arrivals) and destination (departures) codes without an equal key in the clean airport lookup.
WITH lookup AS (
    SELECT DISTINCT iata_code FROM airport_codes
    WHERE coalesce(iata_code, '') <> ''
      AND coalesce(type, '') NOT IN ('heliport', 'closed', 'seaplane_base', 'balloonport')
      AND NOT regexp_matches(coalesce(ident, ''), '[0-9]')
), rows AS (
    SELECT any_value(dep_airport_code) AS code, any_value(id) AS id FROM feed_arrivals GROUP BY snapshot_id, seq
    UNION ALL
    SELECT any_value(airportcode) AS code, any_value(id) AS id FROM feed_departures GROUP BY snapshot_id, seq
)
SELECT code, count(*) AS rows, count(DISTINCT id) AS flights
FROM rows
WHERE code IS NULL OR code NOT IN (SELECT iata_code FROM lookup)
GROUP BY code
