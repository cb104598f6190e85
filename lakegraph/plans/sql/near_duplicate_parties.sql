-- Individuals' business keys with the same birth date and name trigram Jaccard similarity >= 0.5.
WITH p AS (
  SELECT DISTINCT party_bk, date_of_birth, lower(trim(party_name)) AS n FROM party
  WHERE upper(trim(party_type_cd)) = 'IND' AND date_of_birth IS NOT NULL AND party_bk IS NOT NULL AND party_name IS NOT NULL
), s AS (
  SELECT party_bk, date_of_birth,
         CASE WHEN length(n) < 3 THEN [n] ELSE list_distinct([substring(n, i, 3) FOR i IN range(1, length(n) - 1)]) END AS sh
  FROM p
), pairs AS (
  SELECT a.party_bk AS party_bk_a, b.party_bk AS party_bk_b,
         len(list_intersect(a.sh, b.sh)) * 1.0 / (len(a.sh) + len(b.sh) - len(list_intersect(a.sh, b.sh))) AS sim
  FROM s a JOIN s b ON a.date_of_birth = b.date_of_birth AND a.party_bk < b.party_bk)
SELECT party_bk_a, party_bk_b, max(sim) AS similarity FROM pairs GROUP BY 1, 2 HAVING max(sim) >= 0.5
