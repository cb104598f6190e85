-- Distinct parent keys no keyed child refers to, per rule.
SELECT 'OWNS' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL))
UNION ALL
SELECT 'PRODUCT_FOR' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL))
UNION ALL
SELECT 'HAS_COVERAGE' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL))
UNION ALL
SELECT 'RAISES' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL))
UNION ALL
SELECT 'GENERATES_CLAIM' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL))
UNION ALL
SELECT 'HAS_PAYMENT' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL))
UNION ALL
SELECT 'MAKES_CONTACT' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL))
UNION ALL
SELECT 'CLASSIFIES' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL))
UNION ALL
SELECT 'HAS_AGENT_EVENT' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL))
UNION ALL
SELECT 'PERFORMS' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL))
UNION ALL
SELECT 'HAS_TERMINATION' AS rel_type, CAST(k AS VARCHAR) AS parent_id FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) p WHERE k NOT IN (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL))
