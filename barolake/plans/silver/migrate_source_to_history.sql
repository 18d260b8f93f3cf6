SELECT location_name, moment::DATE AS obs_date, hour(moment)::TINYINT AS obs_hour,
       coalesce(if(isnan(temperature), NULL, temperature), -1) AS temp_c,
       -1::DOUBLE AS pressure_mb, -1::DOUBLE AS precip_mm,
       coalesce(if(isnan(humidity), NULL, humidity), -1) AS humidity,
       id AS source_id
FROM (SELECT *, coalesce(updated_at, TIMESTAMP '1900-01-01') AS moment FROM source_observations)
WHERE location_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_name, obs_date, obs_hour ORDER BY moment DESC, id DESC
) = 1
