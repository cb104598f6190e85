-- Policies with graph-ready values: ISO dates and timestamps, decimals as doubles.
SELECT policy_sk, enterprise_policy_id, policy_bk, party_sk, product_sk, property_sk, policy_number, policy_type_cd,
       policy_status_cd, strftime(policy_start_dt, '%Y-%m-%d') AS policy_start_dt,
       strftime(policy_end_dt, '%Y-%m-%d') AS policy_end_dt, CAST(annual_premium_amt AS DOUBLE) AS annual_premium_amt,
       CASE WHEN strftime(effective_dtm, '%f') = '000000' THEN strftime(effective_dtm, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(effective_dtm, '%Y-%m-%dT%H:%M:%S.%f') END AS effective_dtm,
       CASE WHEN strftime(expiry_dtm, '%f') = '000000' THEN strftime(expiry_dtm, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(expiry_dtm, '%Y-%m-%dT%H:%M:%S.%f') END AS expiry_dtm,
       current_ind
FROM policies
