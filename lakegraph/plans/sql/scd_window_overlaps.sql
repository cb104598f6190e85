-- Pairs of versions of one party whose [effective, expiry) windows overlap.
WITH v AS (
  SELECT * FROM party WHERE party_sk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_sk ORDER BY updated_dtm DESC) = 1)
SELECT a.party_bk, a.party_sk AS party_sk_a, b.party_sk AS party_sk_b,
       greatest(a.effective_dtm, b.effective_dtm) AS overlap_start, least(a.expiry_dtm, b.expiry_dtm) AS overlap_end
FROM v a JOIN v b ON a.party_bk = b.party_bk AND a.party_sk < b.party_sk
WHERE a.effective_dtm < b.expiry_dtm AND b.effective_dtm < a.expiry_dtm
