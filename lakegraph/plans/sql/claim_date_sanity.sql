-- (claim, issue): loss outside a period of its policy, or reported before the loss.
WITH c AS (
  SELECT claim_sk, policy_sk,
         CASE WHEN regexp_full_match(loss_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(loss_dt, '%Y-%m-%d') AS DATE) END AS loss,
         CASE WHEN regexp_full_match(reported_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(reported_dt, '%Y-%m-%d') AS DATE) END AS rep
  FROM fact_claim
), per AS (SELECT DISTINCT policy_sk, policy_start_dt, policy_end_dt FROM policies WHERE policy_sk IS NOT NULL)
SELECT DISTINCT claim_sk, issue FROM (
  SELECT c.claim_sk, 'loss_before_start' AS issue FROM c JOIN per USING (policy_sk) WHERE c.loss < per.policy_start_dt
  UNION ALL SELECT c.claim_sk, 'loss_after_end' FROM c JOIN per USING (policy_sk) WHERE c.loss > per.policy_end_dt
  UNION ALL SELECT claim_sk, 'reported_before_loss' FROM c WHERE loss IS NOT NULL AND rep < loss)
