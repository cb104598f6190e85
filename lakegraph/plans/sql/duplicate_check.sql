-- Party rows whose key repeats; one most recently updated row per key is kept.
SELECT party_sk, updated_dtm, count(*) OVER (PARTITION BY party_sk) AS key_rows,
       row_number() OVER (PARTITION BY party_sk ORDER BY updated_dtm DESC) = 1 AS keep
FROM party WHERE party_sk IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY party_sk) > 1
