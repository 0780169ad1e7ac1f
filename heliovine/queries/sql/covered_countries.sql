SELECT DISTINCT country FROM countries JOIN stations USING (country_code)
