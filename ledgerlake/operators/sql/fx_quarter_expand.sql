-- Quarterly observations spread over their three months.
SELECT currency_code, strftime(obs_date + to_months(k), '%Y-%m') AS year_month,
         CASE WHEN invert THEN 1.0 / value ELSE value END AS rate_to_usd
  FROM (SELECT series_id, s.currency_code, s.frequency, s.invert, obs_date, value FROM (
  SELECT series_id, obs_date, arg_max(value, landed_at) AS value FROM (
    SELECT o.series_id, CASE WHEN regexp_full_match(o.obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.obs_date, '%Y-%m-%d')::DATE END AS obs_date, (CASE WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(o.value) AS DOUBLE) END) AS value, o.landed_at FROM fx_observations o)
  WHERE obs_date IS NOT NULL AND value IS NOT NULL AND NOT isinf(value) GROUP BY series_id, obs_date)
JOIN fx_series s USING (series_id)), range(3) t(k)
  WHERE frequency = 'q' AND value <> 0 AND day(obs_date) = 1 AND month(obs_date) IN (1, 4, 7, 10)
