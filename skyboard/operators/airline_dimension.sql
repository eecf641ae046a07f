-- Clean airline lookup: \N read as null, inactive lines and blank codes dropped,
-- the greatest line number per IATA code wins.
WITH cleaned AS (
    SELECT line_no,
           NULLIF(Name, '\N') AS Name,
           NULLIF(IATA, '\N') AS IATA,
           NULLIF(ICAO, '\N') AS ICAO,
           NULLIF(Active, '\N') AS Active
    FROM airline_codes
), kept AS (
    SELECT * FROM cleaned
    WHERE (Active IS NULL OR Active <> 'N') AND coalesce(IATA, '') <> '' AND coalesce(ICAO, '') <> ''
)
SELECT IATA, ICAO, Name, line_no,
       coalesce(ICAO IN ('AUA', 'DLH', 'UAL', 'SAB', 'CCA', 'ANA', 'SAS', 'SWR', 'BEL'), false) AS alliance
FROM kept
QUALIFY row_number() OVER (PARTITION BY IATA ORDER BY line_no DESC) = 1
