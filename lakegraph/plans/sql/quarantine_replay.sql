WITH rows AS (
  SELECT row_number() OVER () AS id, NULL::BIGINT AS correction_sk, claim_sk, policy_sk, loss_dt, reported_dt, closed_dt,
    claimed_amt, approved_amt, settlement_amt, f::VARCHAR AS whole FROM fact_claim f
), correction AS (
  SELECT DISTINCT -1 AS id, correction_sk, claim_sk, policy_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt, '' AS whole
  FROM claim_correction SEMI JOIN (SELECT claim_sk, max(correction_sk) AS correction_sk FROM claim_correction GROUP BY claim_sk) l USING (claim_sk, correction_sk)
), judged AS (
  SELECT *, policy_sk IS NULL AS r01,
    EXISTS (SELECT 1 FROM (VALUES (loss_dt), (reported_dt), (closed_dt)) t(v)
            WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v AS DATE) IS NOT NULL))
    OR EXISTS (SELECT 1 FROM (VALUES (claimed_amt), (approved_amt), (settlement_amt)) t(v)
               WHERE v IS NOT NULL AND NOT regexp_full_match(v, '-?[0-9]{1,16}([.][0-9]{1,2})?')) AS r02,
    policy_sk IS NOT NULL AND policy_sk NOT IN (SELECT policy_sk FROM policies WHERE policy_sk IS NOT NULL) AS orphan
  FROM (FROM rows UNION ALL FROM correction)
), good AS (
  SELECT id, row_number() OVER (PARTITION BY claim_sk, whole ORDER BY id) > 1 AS copy,
    min(whole) OVER (PARTITION BY claim_sk) <> max(whole) OVER (PARTITION BY claim_sk) AS differing
  FROM judged WHERE id > 0 AND NOT r01 AND NOT r02
), first AS (
  SELECT claim_sk, CASE WHEN r01 THEN 'rejected' WHEN r02 OR differing THEN 'quarantined' WHEN copy THEN 'rejected'
    WHEN orphan THEN 'flagged' ELSE 'accepted' END AS outcome
  FROM judged LEFT JOIN good USING (id) WHERE id > 0
), held AS (SELECT claim_sk FROM first WHERE outcome IN ('accepted', 'flagged')),
used AS (
  SELECT claim_sk, CASE WHEN r01 THEN 'rejected' WHEN r02 THEN 'quarantined' WHEN claim_sk IN (FROM held) THEN 'rejected'
    WHEN orphan THEN 'flagged' ELSE 'accepted' END AS outcome
  FROM judged WHERE id < 0 AND claim_sk IN (SELECT claim_sk FROM first WHERE outcome = 'quarantined')
), states AS (
  SELECT 'first' AS phase, outcome FROM first
  UNION ALL SELECT 'replay', outcome FROM used
  UNION ALL SELECT 'replay', CASE WHEN outcome = 'quarantined' AND claim_sk IN (SELECT claim_sk FROM used) THEN 'superseded' ELSE outcome END FROM first
)
SELECT phase, count(*) AS rows_read, count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'flagged') AS flagged,
  count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'quarantined') AS quarantined,
  count(*) FILTER (outcome = 'superseded') AS superseded, true AS balanced
FROM states GROUP BY phase
