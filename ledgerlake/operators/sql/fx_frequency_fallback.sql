
SELECT currency_code, frequency, series_id FROM (
  SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY r, series_id) AS rn FROM (
    SELECT DISTINCT s.currency_code, s.frequency, s.series_id,
           CASE s.frequency WHEN 'd' THEN 1 WHEN 'm' THEN 2 WHEN 'q' THEN 3 END AS r
    FROM (SELECT series_id, s.currency_code, s.frequency, s.invert, obs_date, value FROM (
  SELECT series_id, obs_date, arg_max(value, landed_at) AS value FROM (
    SELECT o.series_id, CASE WHEN regexp_full_match(o.obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.obs_date, '%Y-%m-%d')::DATE END AS obs_date, (CASE WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(o.value) AS DOUBLE) END) AS value, o.landed_at FROM fx_observations o)
  WHERE obs_date IS NOT NULL AND value IS NOT NULL AND NOT isinf(value) GROUP BY series_id, obs_date)
JOIN fx_series s USING (series_id)) s) WHERE r IS NOT NULL)
WHERE rn = 1
