-- Ten-digit filer numbers.
SELECT symbol, cik_raw, cik_code, cik_code IS NOT NULL AS is_valid FROM (
  SELECT c.symbol, c.cik_code AS cik_raw, (SELECT CASE WHEN regexp_full_match(p, '[0-9]{10}') THEN p END FROM
   (SELECT CASE WHEN regexp_full_match(s, '[0-9]{1,10}') THEN lpad(s, 10, '0') ELSE s END AS p FROM
     (SELECT regexp_replace(regexp_replace(c.cik_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS s))) AS cik_code FROM companies c)
