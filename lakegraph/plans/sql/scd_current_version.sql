-- Current version of each party business key (latest effective, ties larger key) and version counts.
WITH v AS (
  SELECT * FROM party WHERE party_sk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_sk ORDER BY updated_dtm DESC) = 1
), cur AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY party_bk ORDER BY effective_dtm DESC, party_sk DESC) = 1)
SELECT c.party_bk, c.party_sk, c.party_name, c.party_status_cd, c.effective_dtm,
       CAST((SELECT count(*) FROM v WHERE v.party_bk = c.party_bk) AS INTEGER) AS versions,
       CAST((SELECT count(*) FROM v WHERE v.party_bk = c.party_bk AND upper(trim(v.current_ind)) = 'Y') AS INTEGER) AS flagged_current
FROM cur c
