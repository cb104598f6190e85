-- Every claim row routed by its first failing rule (mandatory keys, strict text, duplicates, orphan policy).
WITH base AS (
  SELECT *,
    (CASE WHEN claim_sk IS NULL THEN 1 ELSE 0 END) + (CASE WHEN policy_sk IS NULL THEN 1 ELSE 0 END) AS n_null,
    list_filter([
      CASE WHEN loss_dt IS NOT NULL AND NOT coalesce(regexp_full_match(loss_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(loss_dt, '%Y-%m-%d') IS NOT NULL, false) THEN {'c': 'loss_dt', 'v': loss_dt} END,
      CASE WHEN reported_dt IS NOT NULL AND NOT coalesce(regexp_full_match(reported_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reported_dt, '%Y-%m-%d') IS NOT NULL, false) THEN {'c': 'reported_dt', 'v': reported_dt} END,
      CASE WHEN closed_dt IS NOT NULL AND NOT coalesce(regexp_full_match(closed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(closed_dt, '%Y-%m-%d') IS NOT NULL, false) THEN {'c': 'closed_dt', 'v': closed_dt} END,
      CASE WHEN claimed_amt IS NOT NULL AND NOT regexp_full_match(claimed_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN {'c': 'claimed_amt', 'v': claimed_amt} END,
      CASE WHEN approved_amt IS NOT NULL AND NOT regexp_full_match(approved_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN {'c': 'approved_amt', 'v': approved_amt} END,
      CASE WHEN settlement_amt IS NOT NULL AND NOT regexp_full_match(settlement_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN {'c': 'settlement_amt', 'v': settlement_amt} END
    ], lambda x: x IS NOT NULL) AS bad,
    coalesce(policy_sk IS NOT NULL AND policy_sk NOT IN (SELECT policy_sk FROM policies WHERE policy_sk IS NOT NULL), false) AS orphan,
    row_number() OVER (PARTITION BY claim_sk, enterprise_claim_id, policy_sk, party_sk, claim_number, claim_type_cd, claim_status_cd, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt, fraud_ind) AS copy_no
  FROM fact_claim
), versions AS (
  SELECT claim_sk, count(*) AS versions
  FROM (SELECT DISTINCT claim_sk, enterprise_claim_id, policy_sk, party_sk, claim_number, claim_type_cd, claim_status_cd, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt, fraud_ind FROM base WHERE n_null = 0 AND len(bad) = 0)
  GROUP BY claim_sk
), marked AS (
  SELECT b.*,
    CASE WHEN b.n_null > 0 OR len(b.bad) > 0 THEN NULL
         WHEN v.versions > 1 THEN 'differing' WHEN b.copy_no > 1 THEN 'copy' END AS dup
  FROM base b LEFT JOIN versions v ON b.claim_sk = v.claim_sk
), decided AS (
  SELECT *,
    CASE WHEN n_null > 0 THEN 'rejected' WHEN len(bad) > 0 THEN 'quarantined'
         WHEN dup = 'copy' THEN 'rejected' WHEN dup = 'differing' THEN 'quarantined'
         WHEN orphan THEN 'flagged' ELSE 'accepted' END AS disposition,
    CASE WHEN n_null > 0 THEN 'ENG_DQ_R01' WHEN len(bad) > 0 THEN 'ENG_DQ_R02'
         WHEN dup IS NOT NULL THEN 'ENG_DQ_R05' WHEN orphan THEN 'ENG_DQ_REF02' END AS rule_id
  FROM marked
)
SELECT claim_sk, disposition, rule_id FROM decided
