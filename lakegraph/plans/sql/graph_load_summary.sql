-- Rows submitted and skipped per label; edge pairs submitted and child rows skipped per rule.
SELECT 'node' AS kind, 'Party' AS name, count(party_sk) AS submitted, count(*) - count(party_sk) AS skipped FROM party
UNION ALL
SELECT 'node' AS kind, 'Policy' AS name, count(policy_sk) AS submitted, count(*) - count(policy_sk) AS skipped FROM policies
UNION ALL
SELECT 'node' AS kind, 'Product' AS name, count(product_sk) AS submitted, count(*) - count(product_sk) AS skipped FROM product
UNION ALL
SELECT 'node' AS kind, 'Coverage' AS name, count(coverage_sk) AS submitted, count(*) - count(coverage_sk) AS skipped FROM coverage
UNION ALL
SELECT 'node' AS kind, 'ServiceRequest' AS name, count(service_request_sk) AS submitted, count(*) - count(service_request_sk) AS skipped FROM service_request
UNION ALL
SELECT 'node' AS kind, 'FactClaim' AS name, count(claim_sk) AS submitted, count(*) - count(claim_sk) AS skipped FROM fact_claim
UNION ALL
SELECT 'node' AS kind, 'ClaimPayment' AS name, count(payment_sk) AS submitted, count(*) - count(payment_sk) AS skipped FROM claim_payment
UNION ALL
SELECT 'node' AS kind, 'CallType' AS name, count(call_type_sk) AS submitted, count(*) - count(call_type_sk) AS skipped FROM call_types
UNION ALL
SELECT 'node' AS kind, 'Agent' AS name, count(agent_sk) AS submitted, count(*) - count(agent_sk) AS skipped FROM agents
UNION ALL
SELECT 'node' AS kind, 'RouteCallDetail' AS name, count(route_call_sk) AS submitted, count(*) - count(route_call_sk) AS skipped FROM route_call_details
UNION ALL
SELECT 'node' AS kind, 'TerminationCallDetail' AS name, count(termination_call_sk) AS submitted, count(*) - count(termination_call_sk) AS skipped FROM terminate_calls
UNION ALL
SELECT 'node' AS kind, 'AgentEventDetail' AS name, count(agent_event_sk) AS submitted, count(*) - count(agent_event_sk) AS skipped FROM agent_event_details
UNION ALL
SELECT 'edge' AS kind, 'OWNS' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM policies WHERE party_sk IS NULL OR policy_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'PRODUCT_FOR' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM policies WHERE product_sk IS NULL OR policy_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'HAS_COVERAGE' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM coverage WHERE policy_sk IS NULL OR coverage_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'RAISES' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM service_request WHERE party_sk IS NULL OR service_request_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'GENERATES_CLAIM' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM fact_claim WHERE policy_sk IS NULL OR claim_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'HAS_PAYMENT' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM claim_payment WHERE claim_sk IS NULL OR payment_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'MAKES_CONTACT' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM route_call_details WHERE customer_sk IS NULL OR route_call_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'CLASSIFIES' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM route_call_details WHERE call_type_sk IS NULL OR route_call_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'HAS_AGENT_EVENT' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM agent_event_details WHERE route_call_sk IS NULL OR agent_event_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'PERFORMS' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM agent_event_details WHERE agent_sk IS NULL OR agent_event_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL))) AS skipped
UNION ALL
SELECT 'edge' AS kind, 'HAS_TERMINATION' AS name,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))) AS submitted,
  (SELECT count(*) FROM terminate_calls WHERE route_call_sk IS NULL OR termination_call_sk IS NULL)
   + (SELECT count(*) FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL) c WHERE fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS skipped
