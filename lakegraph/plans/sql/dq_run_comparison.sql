WITH last AS (SELECT claim_sk, max(correction_sk) AS correction_sk FROM claim_correction GROUP BY claim_sk),
claims AS (
  SELECT 1 AS run, claim_sk, policy_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt FROM fact_claim
  UNION ALL
  SELECT 2, claim_sk, policy_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt FROM fact_claim
  WHERE claim_sk NOT IN (SELECT claim_sk FROM last WHERE claim_sk IS NOT NULL)
  UNION ALL
  SELECT DISTINCT 2, claim_sk, policy_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt
  FROM claim_correction SEMI JOIN last USING (claim_sk, correction_sk) WHERE claim_sk IN (SELECT claim_sk FROM fact_claim)
), texts AS (UNPIVOT (SELECT run, claim_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt FROM claims)
  ON loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt INTO NAME col VALUE v),
violation AS (
  SELECT run, 'ENG_DQ_R01' AS rule_id, claim_sk, 'policy_sk' AS col FROM claims WHERE policy_sk IS NULL
  UNION SELECT run, 'ENG_DQ_R02', claim_sk, col FROM texts
  WHERE NOT CASE WHEN col LIKE '%_dt' THEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v AS DATE) IS NOT NULL
                 ELSE regexp_full_match(v, '-?[0-9]{1,16}([.][0-9]{1,2})?') END
  UNION SELECT run, 'ENG_DQ_R05', claim_sk, NULL FROM claims GROUP BY run, claim_sk HAVING count(*) > 1
  UNION SELECT run, 'ENG_DQ_REF02', claim_sk, 'policy_sk' FROM claims
  WHERE policy_sk IS NOT NULL AND policy_sk NOT IN (SELECT policy_sk FROM policies WHERE policy_sk IS NOT NULL)
), each AS (SELECT rule_id, claim_sk, col, bool_or(run = 1) AS a, bool_or(run = 2) AS b FROM violation GROUP BY ALL)
SELECT rule_id, count(*) FILTER (a) AS first_run, count(*) FILTER (b) AS second_run, count(*) FILTER (a AND NOT b) AS resolved,
  count(*) FILTER (a AND b) AS persisting, count(*) FILTER (b AND NOT a) AS added
FROM (VALUES ('ENG_DQ_R01'), ('ENG_DQ_R02'), ('ENG_DQ_R05'), ('ENG_DQ_REF02')) AS rules(rule_id) LEFT JOIN each USING (rule_id)
GROUP BY rule_id
