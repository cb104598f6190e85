-- Two-hop paths party -> owned policy -> claim over edges with existing parents.
WITH owns AS (SELECT DISTINCT party_sk, policy_sk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL
              AND party_sk IN (SELECT party_sk FROM party WHERE party_sk IS NOT NULL)),
gen AS (SELECT DISTINCT policy_sk, claim_sk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL
        AND policy_sk IN (SELECT policy_sk FROM policies WHERE policy_sk IS NOT NULL))
SELECT DISTINCT CAST(o.party_sk AS VARCHAR) AS party_id, CAST(o.policy_sk AS VARCHAR) AS policy_id, CAST(g.claim_sk AS VARCHAR) AS claim_id
FROM owns o JOIN gen g USING (policy_sk)
