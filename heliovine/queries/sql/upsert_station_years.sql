SELECT country_code, place, obs_year, report_id, reported_at,
       CASE WHEN len([m FOR m IN months IF m >= 0 AND isfinite(m)]) = 12
            THEN list_sum(months) / 12 END AS radiation_avg
FROM (
    SELECT *, [m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12] AS months
    FROM station_years WHERE country_code IS NOT NULL AND place IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY country_code, place, obs_year ORDER BY reported_at DESC, report_id DESC
) = 1
