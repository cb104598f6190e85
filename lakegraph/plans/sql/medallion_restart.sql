-- Every stored table after a restarted run: layer rows, nodes per label, edges per one-to-many rule.
SELECT 'bronze' AS layer, 'party' AS name, count(*) AS rows FROM party
UNION ALL
SELECT 'bronze' AS layer, 'policies' AS name, count(*) AS rows FROM policies
UNION ALL
SELECT 'bronze' AS layer, 'product' AS name, count(*) AS rows FROM product
UNION ALL
SELECT 'bronze' AS layer, 'coverage' AS name, count(*) AS rows FROM coverage
UNION ALL
SELECT 'bronze' AS layer, 'service_request' AS name, count(*) AS rows FROM service_request
UNION ALL
SELECT 'bronze' AS layer, 'fact_claim' AS name, count(*) AS rows FROM fact_claim
UNION ALL
SELECT 'bronze' AS layer, 'claim_payment' AS name, count(*) AS rows FROM claim_payment
UNION ALL
SELECT 'bronze' AS layer, 'call_types' AS name, count(*) AS rows FROM call_types
UNION ALL
SELECT 'bronze' AS layer, 'agents' AS name, count(*) AS rows FROM agents
UNION ALL
SELECT 'bronze' AS layer, 'route_call_details' AS name, count(*) AS rows FROM route_call_details
UNION ALL
SELECT 'bronze' AS layer, 'terminate_calls' AS name, count(*) AS rows FROM terminate_calls
UNION ALL
SELECT 'bronze' AS layer, 'agent_event_details' AS name, count(*) AS rows FROM agent_event_details
UNION ALL
SELECT 'silver' AS layer, 'party' AS name, count(*) AS rows FROM party
UNION ALL
SELECT 'silver' AS layer, 'policies' AS name, count(*) AS rows FROM policies
UNION ALL
SELECT 'silver' AS layer, 'product' AS name, count(*) AS rows FROM product
UNION ALL
SELECT 'silver' AS layer, 'coverage' AS name, count(*) AS rows FROM coverage
UNION ALL
SELECT 'silver' AS layer, 'service_request' AS name, count(*) AS rows FROM service_request
UNION ALL
SELECT 'silver' AS layer, 'fact_claim' AS name, count(*) AS rows FROM fact_claim
UNION ALL
SELECT 'silver' AS layer, 'claim_payment' AS name, count(*) AS rows FROM claim_payment
UNION ALL
SELECT 'silver' AS layer, 'call_types' AS name, count(*) AS rows FROM call_types
UNION ALL
SELECT 'silver' AS layer, 'agents' AS name, count(*) AS rows FROM agents
UNION ALL
SELECT 'silver' AS layer, 'route_call_details' AS name, count(*) AS rows FROM route_call_details
UNION ALL
SELECT 'silver' AS layer, 'terminate_calls' AS name, count(*) AS rows FROM terminate_calls
UNION ALL
SELECT 'silver' AS layer, 'agent_event_details' AS name, count(*) AS rows FROM agent_event_details
UNION ALL
SELECT 'node' AS layer, 'Party' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'Policy' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'Product' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'Coverage' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(coverage_sk AS BIGINT) AS k FROM coverage WHERE coverage_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'ServiceRequest' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(service_request_sk AS BIGINT) AS k FROM service_request WHERE service_request_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'FactClaim' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'ClaimPayment' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(payment_sk AS BIGINT) AS k FROM claim_payment WHERE payment_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'CallType' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'Agent' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'RouteCallDetail' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'TerminationCallDetail' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(termination_call_sk AS BIGINT) AS k FROM terminate_calls WHERE termination_call_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'node' AS layer, 'AgentEventDetail' AS name, (SELECT count(*) FROM (SELECT DISTINCT CAST(agent_event_sk AS BIGINT) AS k FROM agent_event_details WHERE agent_event_sk IS NOT NULL) x) AS rows
UNION ALL
SELECT 'edge' AS layer, 'OWNS' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'PRODUCT_FOR' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'HAS_COVERAGE' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'RAISES' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'GENERATES_CLAIM' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'HAS_PAYMENT' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'MAKES_CONTACT' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'CLASSIFIES' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'HAS_AGENT_EVENT' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS layer, 'PERFORMS' AS name, count(*) AS rows FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL)))
