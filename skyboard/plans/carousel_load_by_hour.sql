-- Flights per hub, day, hour and carousel (trimmed, distinct per flight) from each flight's latest state.
WITH state AS (
    SELECT s.hub, f.*
    FROM feed_arrivals f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
    WHERE f.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.snapshot_ts DESC, f.snapshot_id DESC, f.seq DESC) = 1
), timed AS (
    SELECT hub, id, baggage, claim, claim1, claim2, claim3,
           CASE WHEN coalesce(actualtime, '') = '' THEN publishedTime ELSE actualtime END AS t_text
    FROM state
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(t_text, '%Y-%m-%d %H:%M:%S') END AS t
    FROM timed
), used AS (
    SELECT DISTINCT hub, id, t, carousel
    FROM (
        SELECT hub, id, t, trim(unnest([baggage, claim, claim1, claim2, claim3])) AS carousel
        FROM parsed WHERE t IS NOT NULL
    )
    WHERE coalesce(carousel, '') <> ''
)
SELECT hub, CAST(t AS DATE) AS day, CAST(hour(t) AS INTEGER) AS hour, carousel, count(*) AS flights
FROM used
GROUP BY hub, CAST(t AS DATE), hour(t), carousel
