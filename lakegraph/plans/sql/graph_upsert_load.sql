-- First load into an empty graph: keyed rows sent and nodes stored per table; pairs per one-to-many rule.
SELECT 'node' AS kind, 'party' AS name, count(party_sk) AS submitted, count(DISTINCT party_sk) AS stored FROM party
UNION ALL
SELECT 'node' AS kind, 'policies' AS name, count(policy_sk) AS submitted, count(DISTINCT policy_sk) AS stored FROM policies
UNION ALL
SELECT 'node' AS kind, 'product' AS name, count(product_sk) AS submitted, count(DISTINCT product_sk) AS stored FROM product
UNION ALL
SELECT 'node' AS kind, 'coverage' AS name, count(coverage_sk) AS submitted, count(DISTINCT coverage_sk) AS stored FROM coverage
UNION ALL
SELECT 'node' AS kind, 'service_request' AS name, count(service_request_sk) AS submitted, count(DISTINCT service_request_sk) AS stored FROM service_request
UNION ALL
SELECT 'node' AS kind, 'fact_claim' AS name, count(claim_sk) AS submitted, count(DISTINCT claim_sk) AS stored FROM fact_claim
UNION ALL
SELECT 'node' AS kind, 'claim_payment' AS name, count(payment_sk) AS submitted, count(DISTINCT payment_sk) AS stored FROM claim_payment
UNION ALL
SELECT 'node' AS kind, 'call_types' AS name, count(call_type_sk) AS submitted, count(DISTINCT call_type_sk) AS stored FROM call_types
UNION ALL
SELECT 'node' AS kind, 'agents' AS name, count(agent_sk) AS submitted, count(DISTINCT agent_sk) AS stored FROM agents
UNION ALL
SELECT 'node' AS kind, 'route_call_details' AS name, count(route_call_sk) AS submitted, count(DISTINCT route_call_sk) AS stored FROM route_call_details
UNION ALL
SELECT 'node' AS kind, 'terminate_calls' AS name, count(termination_call_sk) AS submitted, count(DISTINCT termination_call_sk) AS stored FROM terminate_calls
UNION ALL
SELECT 'node' AS kind, 'agent_event_details' AS name, count(agent_event_sk) AS submitted, count(DISTINCT agent_event_sk) AS stored FROM agent_event_details
UNION ALL
SELECT 'edge' AS kind, 'OWNS' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'PRODUCT_FOR' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'HAS_COVERAGE' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'RAISES' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'GENERATES_CLAIM' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'HAS_PAYMENT' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'MAKES_CONTACT' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'CLASSIFIES' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'HAS_AGENT_EVENT' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))
UNION ALL
SELECT 'edge' AS kind, 'PERFORMS' AS name, count(*) AS submitted, count(*) AS stored FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL)))
