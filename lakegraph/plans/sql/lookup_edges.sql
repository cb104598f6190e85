-- FOR_PARTY edges from claims and service requests to an existing party, not deduplicated.
SELECT 'FOR_PARTY' AS rel_type, 'FactClaim' AS src_label, CAST(claim_sk AS VARCHAR) AS src_id,
       'Party' AS dst_label, CAST(party_sk AS VARCHAR) AS dst_id
FROM fact_claim WHERE claim_sk IS NOT NULL AND party_sk IN (SELECT party_sk FROM party WHERE party_sk IS NOT NULL)
UNION ALL
SELECT 'FOR_PARTY', 'ServiceRequest', CAST(service_request_sk AS VARCHAR), 'Party', CAST(party_sk AS VARCHAR)
FROM service_request
WHERE service_request_sk IS NOT NULL AND party_sk IN (SELECT party_sk FROM party WHERE party_sk IS NOT NULL)
