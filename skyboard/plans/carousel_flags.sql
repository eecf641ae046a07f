-- Board carousel text of each flight's latest state and whether it is an international carousel.
WITH state AS (
    SELECT s.hub, f.id, coalesce(f.baggage, '') AS baggage, coalesce(f.claim, '') AS claim,
           coalesce(f.claim1, '') AS claim1, coalesce(f.claim2, '') AS claim2
    FROM feed_arrivals f JOIN feed_snapshots s ON f.snapshot_id = s.snapshot_id
    WHERE f.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY s.snapshot_ts DESC, f.snapshot_id DESC, f.seq DESC) = 1
), flagged AS (
    SELECT id, hub,
           CASE WHEN baggage = '' AND claim = '' THEN regexp_replace(claim1 || ',' || claim2, ',+$', '')
                ELSE baggage END AS carousel
    FROM state
)
SELECT id, hub, carousel,
       coalesce(regexp_full_match(carousel, '[0-9]+') AND TRY_CAST(carousel AS DECIMAL(38, 0)) > 14, false)
           OR contains(carousel, ',') AS international_carousel
FROM flagged
