-- Distinct non-null keys per label.
SELECT 'Party' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'Policy' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'Product' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'Coverage' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(coverage_sk AS BIGINT) AS k FROM coverage WHERE coverage_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'ServiceRequest' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(service_request_sk AS BIGINT) AS k FROM service_request WHERE service_request_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'FactClaim' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'ClaimPayment' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(payment_sk AS BIGINT) AS k FROM claim_payment WHERE payment_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'CallType' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'Agent' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'RouteCallDetail' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'TerminationCallDetail' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(termination_call_sk AS BIGINT) AS k FROM terminate_calls WHERE termination_call_sk IS NOT NULL) x) AS node_count
UNION ALL
SELECT 'AgentEventDetail' AS label, (SELECT count(*) FROM (SELECT DISTINCT CAST(agent_event_sk AS BIGINT) AS k FROM agent_event_details WHERE agent_event_sk IS NOT NULL) x) AS node_count
