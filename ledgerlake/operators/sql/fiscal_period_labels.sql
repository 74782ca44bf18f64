-- Fiscal header per landed fact.
SELECT cik_code, concept, accn, end_date, fy, upper(trim(fp)) AS fp,
       CASE WHEN fy IS NOT NULL AND fp IS NOT NULL THEN upper(trim(fp)) || '_' || CAST(fy AS VARCHAR) END AS header
FROM filing_facts
