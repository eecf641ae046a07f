-- Flights listed, cancelled and delayed over 15 minutes with the median delay, per hub and day, from latest states.
WITH listed AS (
    SELECT 'arrival' AS direction, snapshot_id, seq, id, status, publishedTime, actualtime FROM poll_arrivals
    UNION ALL
    SELECT 'departure', snapshot_id, seq, id, status, publishedTime, actualtime FROM poll_departures
), state AS (
    SELECT f.*, s.hub
    FROM listed f JOIN poll_snapshots s USING (snapshot_id)
    WHERE f.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY direction, f.id ORDER BY s.snapshot_ts DESC, snapshot_id DESC, seq DESC) = 1
), timed AS (
    SELECT direction, hub, coalesce(status = 'Cancelled', false) AS cancelled,
           CASE WHEN regexp_full_match(publishedTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(publishedTime, '%Y-%m-%d %H:%M:%S') END AS published,
           CASE WHEN regexp_full_match(actualtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actualtime, '%Y-%m-%d %H:%M:%S') END AS actual
    FROM state
), delays AS (
    SELECT *, CASE WHEN NOT cancelled THEN epoch(actual - published) / 60.0 END AS delay
    FROM timed WHERE published IS NOT NULL
)
SELECT hub, CAST(published AS DATE) AS day,
       count(*) FILTER (direction = 'arrival') AS arrivals,
       count(*) FILTER (direction = 'arrival' AND cancelled) AS arrivals_cancelled,
       count(*) FILTER (direction = 'arrival' AND delay > 15) AS arrivals_delayed,
       median(delay) FILTER (direction = 'arrival') AS arrivals_median_delay,
       count(*) FILTER (direction = 'departure') AS departures,
       count(*) FILTER (direction = 'departure' AND cancelled) AS departures_cancelled,
       count(*) FILTER (direction = 'departure' AND delay > 15) AS departures_delayed,
       median(delay) FILTER (direction = 'departure') AS departures_median_delay
FROM delays
GROUP BY hub, CAST(published AS DATE)
