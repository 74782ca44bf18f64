-- US taxonomy when any mapped us-gaap concept is present, else international.
SELECT cik_code, CASE WHEN bool_or(cm.concept IS NOT NULL) THEN 'us-gaap' ELSE 'ifrs-full' END AS primary_taxonomy
FROM filing_facts ff
LEFT JOIN (SELECT DISTINCT taxonomy, concept FROM concept_map WHERE taxonomy = 'us-gaap') cm USING (taxonomy, concept)
GROUP BY cik_code
