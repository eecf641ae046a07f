-- Feed rows with malformed time fields, one row per bad field.
WITH arr AS (
    SELECT DISTINCT snapshot_id, seq, id, publishedTime, mwaaTime, actualtime, customsAt FROM feed_arrivals
), dep AS (
    SELECT DISTINCT snapshot_id, seq, id, publishedTime, mwaaTime, actualtime FROM feed_departures
), fields AS (
    SELECT 'arrival' AS direction, snapshot_id, seq, id, 'publishedTime' AS field, publishedTime AS value, true AS required FROM arr
    UNION ALL SELECT 'arrival', snapshot_id, seq, id, 'mwaaTime', mwaaTime, false FROM arr
    UNION ALL SELECT 'arrival', snapshot_id, seq, id, 'actualtime', actualtime, false FROM arr
    UNION ALL SELECT 'arrival', snapshot_id, seq, id, 'customsAt', customsAt, false FROM arr
    UNION ALL SELECT 'departure', snapshot_id, seq, id, 'publishedTime', publishedTime, true FROM dep
    UNION ALL SELECT 'departure', snapshot_id, seq, id, 'mwaaTime', mwaaTime, false FROM dep
    UNION ALL SELECT 'departure', snapshot_id, seq, id, 'actualtime', actualtime, false FROM dep
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END IS NOT NULL AS valid
    FROM fields
)
SELECT direction, snapshot_id, seq, field, id, value
FROM checked
WHERE NOT valid AND (required OR coalesce(value, '') <> '')
