-- uses: station_scan
SELECT country_code, month_no::INTEGER AS month_no, count(*) AS n_stations,
       avg(reading) AS radiation_mean, min(reading) AS radiation_min, max(reading) AS radiation_max
FROM (
    SELECT country_code, unnest(range(13)) AS month_no, unnest([radiation_avg] || months) AS reading
    FROM station_lines
    WHERE radiation_avg IS NOT NULL AND line_id IN (SELECT station_id FROM station_scan)
)
GROUP BY ALL
