-- Feed carrier codes without an equal key in the clean airline lookup, with row and flight counts.
WITH cleaned AS (
    SELECT line_no, NULLIF(IATA, '\N') AS IATA, NULLIF(ICAO, '\N') AS ICAO, NULLIF(Active, '\N') AS Active
    FROM airline_codes
), lookup AS (
    SELECT DISTINCT IATA FROM cleaned
    WHERE (Active IS NULL OR Active <> 'N') AND coalesce(IATA, '') <> '' AND coalesce(ICAO, '') <> ''
), rows AS (
    SELECT any_value(IATA) AS IATA, any_value(id) AS id FROM feed_arrivals GROUP BY snapshot_id, seq
    UNION ALL
    SELECT any_value(IATA) AS IATA, any_value(id) AS id FROM feed_departures GROUP BY snapshot_id, seq
)
SELECT IATA, count(*) AS rows, count(DISTINCT id) AS flights
FROM rows
WHERE IATA IS NULL OR IATA NOT IN (SELECT IATA FROM lookup)
GROUP BY IATA
