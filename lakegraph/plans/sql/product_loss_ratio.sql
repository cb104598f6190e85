-- Premium of current policies, settled claims and loss ratio per line of business.
WITH cur AS (
  SELECT policy_sk, max(annual_premium_amt) AS premium, min(product_sk) AS product_sk
  FROM policies WHERE trim(current_ind) = 'Y' AND policy_sk IS NOT NULL GROUP BY 1
), lob AS (SELECT product_sk, min(lob_cd) AS lob_cd FROM product WHERE product_sk IS NOT NULL GROUP BY 1),
pol AS (SELECT cur.policy_sk, cur.premium, coalesce(lob.lob_cd, 'UNKNOWN') AS lob_cd FROM cur LEFT JOIN lob USING (product_sk)),
settled AS (
  SELECT claim_sk, max(CASE WHEN regexp_full_match(settlement_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(settlement_amt AS DECIMAL(18,2)) END) AS s
  FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY 1),
cl AS (SELECT arg_min(pol.lob_cd, policy_sk) AS lob_cd, f.claim_sk FROM fact_claim f JOIN pol USING (policy_sk) WHERE f.claim_sk IS NOT NULL GROUP BY f.claim_sk),
pc AS (SELECT cl.lob_cd, count(*) AS claims, sum(coalesce(settled.s, 0)) AS settled FROM cl LEFT JOIN settled USING (claim_sk) GROUP BY 1),
pp AS (SELECT lob_cd, count(*) AS policies, CAST(sum(premium) AS DOUBLE) AS premium FROM pol GROUP BY 1)
SELECT coalesce(pp.lob_cd, pc.lob_cd) AS lob_cd, coalesce(pp.policies, 0) AS policies, pp.premium,
       coalesce(pc.claims, 0) AS claims, CAST(coalesce(pc.settled, 0) AS DOUBLE) AS settled,
       CASE WHEN pp.premium <> 0 THEN CAST(coalesce(pc.settled, 0) AS DOUBLE) / pp.premium END AS loss_ratio
FROM pp FULL JOIN pc ON pp.lob_cd = pc.lob_cd
