WITH polls AS (
    SELECT DISTINCT ON (a.id, a.snapshot_id) a.id, a.snapshot_id, a.status, a.actualtime, a.publishedTime, s.hub, s.snapshot_ts
    FROM poll_arrivals a JOIN poll_snapshots s USING (snapshot_id)
    WHERE a.id IS NOT NULL
    ORDER BY a.id, a.snapshot_id, a.seq DESC
), ends AS (
    SELECT id, status, snapshot_ts AS last_ts,
        CASE WHEN regexp_full_match(actualtime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(actualtime AS TIMESTAMP) END AS arrival
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS place FROM polls)
    WHERE place = 1
), shown AS (
    SELECT hub, snapshot_ts, arrival, coalesce(nullif(actualtime, ''), publishedTime) AS shown
    FROM polls JOIN ends USING (id)
    WHERE arrival <= last_ts AND ends.status IS DISTINCT FROM 'Cancelled' AND snapshot_ts < arrival
), errors AS (
    SELECT hub, CAST(floor(epoch(arrival - snapshot_ts) / 3600) AS INTEGER) AS hours_ahead,
        abs(epoch(arrival - try_cast(shown AS TIMESTAMP))) / 60 AS error
    FROM shown
    WHERE regexp_full_match(shown, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_cast(shown AS TIMESTAMP) IS NOT NULL
)
SELECT hub, hours_ahead, count(*) AS listings, avg(error) AS mean_error, avg(CAST(error <= 15 AS INTEGER)) AS within_15
FROM errors
GROUP BY hub, hours_ahead
