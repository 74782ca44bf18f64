-- Filing facts of report forms and their amendments, any case.
SELECT * FROM filing_facts WHERE upper(form) IN ('10-K','10-Q','20-F','40-F','10-K/A','10-Q/A','20-F/A','40-F/A')
