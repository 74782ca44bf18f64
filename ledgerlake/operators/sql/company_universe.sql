-- Companies of the Utilities sector.
SELECT c.symbol, c.company_name, c.sector, c.industry, c.market_cap_group, c.country, c.analyst_rating, c.ma50_vs_200d,
       (SELECT CASE WHEN regexp_full_match(p, '[0-9]{10}') THEN p END FROM
   (SELECT CASE WHEN regexp_full_match(s, '[0-9]{1,10}') THEN lpad(s, 10, '0') ELSE s END AS p FROM
     (SELECT regexp_replace(regexp_replace(c.cik_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS s))) AS cik_code
FROM companies c WHERE lower(trim(c.sector)) = 'utilities'
