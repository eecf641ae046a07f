-- Ten origins per hub with the most distinct arriving flights (latest state), ties by code.
WITH state AS (
    SELECT s.hub, f.id, f.dep_airport_code
    FROM feed_arrivals f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
    WHERE f.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.snapshot_ts DESC, f.snapshot_id DESC, f.seq DESC) = 1
), counted AS (
    SELECT hub, dep_airport_code, count(*) AS flights
    FROM state WHERE dep_airport_code IS NOT NULL GROUP BY hub, dep_airport_code
)
SELECT hub, CAST(row_number() OVER (PARTITION BY hub ORDER BY flights DESC, dep_airport_code) AS INTEGER) AS rank,
       dep_airport_code, flights
FROM counted
QUALIFY rank <= 10
