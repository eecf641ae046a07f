-- Stored airport table: coded airports except heliports and seaplane bases, with a preclearance flag.
SELECT id, ident, type, name, continent, iso_country, iso_region, iata_code, local_code,
       CAST(CASE WHEN coalesce(iata_code, '') IN ('SNN', 'DUB', 'AUH', 'NAS', 'AUA', 'BDA', 'YYC', 'YEG', 'YHZ',
                                                  'YUL', 'YOW', 'YYZ', 'YVR', 'YYJ', 'YWG')
                      OR coalesce(iso_country, '') = 'US'
                 THEN 1 ELSE 0 END AS INTEGER) AS preclearance
FROM airport_codes
WHERE coalesce(iata_code, '') <> '' AND coalesce(type, '') NOT IN ('heliport', 'seaplane_base')
