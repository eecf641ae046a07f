-- Stored airline table load rules: values as written, null as '', repeats kept.
SELECT line_no, Name, IATA, ICAO, Callsign, Country, Active,
       CAST(CASE WHEN ICAO IN ('AUA', 'DLH', 'UAL', 'SAB', 'CCA', 'ANA', 'SAS', 'SWR', 'BEL') THEN 1 ELSE 0 END AS INTEGER)
           AS starAllianceMember
FROM airline_codes
WHERE coalesce(Active, '') <> 'N'
  AND coalesce(IATA, '') NOT IN ('', '\N', '-', '&T', '--')
  AND coalesce(ICAO, '') NOT IN ('', '\N')
  AND NOT contains(coalesce(Name, ''), 'Cargo')
  AND coalesce(Name, '') NOT IN ('Jayrow', 'Avilu', 'U.S. Air')
