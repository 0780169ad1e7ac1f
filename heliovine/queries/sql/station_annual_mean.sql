-- uses: station_lines
SELECT line_id, source_file, radiation_avg FROM station_lines
