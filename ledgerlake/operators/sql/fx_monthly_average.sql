-- Monthly USD rate from daily series, rounded half-even to 4 decimals.
SELECT currency_code, year_month, (CAST(CASE WHEN inv THEN round_even(CAST((n * 10000000000) AS DECIMAL(38,0)) / CAST(su AS DECIMAL(38,0)), 0) ELSE round_even(CAST(su AS DECIMAL(38,0)) / CAST((n * 100) AS DECIMAL(38,0)), 0) END AS DOUBLE) / 10000) AS rate_to_usd FROM (SELECT currency_code, strftime(obs_date, '%Y-%m') AS year_month, avg(value) AS m, bool_or(invert) AS inv, sum(CAST(round(value * 1000000) AS HUGEINT)) AS su, count(*) AS n
  FROM (SELECT series_id, s.currency_code, s.frequency, s.invert, obs_date, value FROM (
  SELECT series_id, obs_date, arg_max(value, landed_at) AS value FROM (
    SELECT o.series_id, CASE WHEN regexp_full_match(o.obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.obs_date, '%Y-%m-%d')::DATE END AS obs_date, (CASE WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(o.value) AS DOUBLE) END) AS value, o.landed_at FROM fx_observations o)
  WHERE obs_date IS NOT NULL AND value IS NOT NULL AND NOT isinf(value) GROUP BY series_id, obs_date)
JOIN fx_series s USING (series_id)) WHERE frequency = 'd' GROUP BY 1, 2 HAVING avg(value) <> 0)
