-- International arrivals per hub, day, hour and customs hall from each flight's latest state.
WITH state AS (
    SELECT s.hub, f.*
    FROM feed_arrivals f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
    WHERE f.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.snapshot_ts DESC, f.snapshot_id DESC, f.seq DESC) = 1
), timed AS (
    SELECT hub, IATA, status,
           CASE WHEN dep_airport_code IN ('AUH', 'DUB', 'SNN', 'AUA', 'BDA', 'NAS', 'YYC', 'YYZ', 'YEG', 'YHZ',
                                          'YUL', 'YOW', 'YVR', 'YYJ', 'YWG', 'SJU', 'STT')
                THEN 0 ELSE international END AS intl,
           CASE WHEN coalesce(actualtime, '') = '' THEN publishedTime ELSE actualtime END AS t_text
    FROM state
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(t_text, '%Y-%m-%d %H:%M:%S') END AS t
    FROM timed
), flights AS (
    SELECT hub, t, coalesce(intl = 1, false) AS iab,
           coalesce(intl = 1, false)
               AND coalesce(IATA IN ('OS', 'DL', 'UA', 'SAB', 'CA', 'NH', 'SK', 'LX', 'SN', 'LH'), false) AS fis
    FROM parsed
    WHERE t IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')
)
SELECT hub, CAST(t AS DATE) AS day, CAST(hour(t) AS INTEGER) AS hour, hall, count(*) AS flights
FROM (
    SELECT hub, t, 'iab' AS hall FROM flights WHERE iab
    UNION ALL
    SELECT hub, t, 'fis' AS hall FROM flights WHERE fis
)
GROUP BY hub, CAST(t AS DATE), hour(t), hall
