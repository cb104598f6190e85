-- Node ids held by more than one row within a label.
WITH u AS (
SELECT 'Party' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT party_sk AS k, count(*) AS source_rows FROM party WHERE party_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT party_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM party WHERE party_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'Policy' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT policy_sk AS k, count(*) AS source_rows FROM policies WHERE policy_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT policy_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM policies WHERE policy_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'Product' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT product_sk AS k, count(*) AS source_rows FROM product WHERE product_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT product_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM product WHERE product_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'Coverage' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT coverage_sk AS k, count(*) AS source_rows FROM coverage WHERE coverage_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT coverage_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM coverage WHERE coverage_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'ServiceRequest' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT service_request_sk AS k, count(*) AS source_rows FROM service_request WHERE service_request_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT service_request_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM service_request WHERE service_request_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'FactClaim' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT claim_sk AS k, count(*) AS source_rows FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT claim_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM fact_claim WHERE claim_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'ClaimPayment' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT payment_sk AS k, count(*) AS source_rows FROM claim_payment WHERE payment_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT payment_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM claim_payment WHERE payment_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'CallType' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT call_type_sk AS k, count(*) AS source_rows FROM call_types WHERE call_type_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT call_type_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM call_types WHERE call_type_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'Agent' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT agent_sk AS k, count(*) AS source_rows FROM agents WHERE agent_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT agent_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM agents WHERE agent_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'RouteCallDetail' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT route_call_sk AS k, count(*) AS source_rows FROM route_call_details WHERE route_call_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT route_call_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM route_call_details WHERE route_call_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'TerminationCallDetail' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT termination_call_sk AS k, count(*) AS source_rows FROM terminate_calls WHERE termination_call_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT termination_call_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM terminate_calls WHERE termination_call_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
UNION ALL
SELECT 'AgentEventDetail' AS label, CAST(r.k AS VARCHAR) AS id, r.source_rows, v.versions FROM
  (SELECT agent_event_sk AS k, count(*) AS source_rows FROM agent_event_details WHERE agent_event_sk IS NOT NULL GROUP BY 1) r JOIN
  (SELECT agent_event_sk AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM agent_event_details WHERE agent_event_sk IS NOT NULL) GROUP BY 1) v ON r.k = v.k
)
SELECT label, id, source_rows AS rows, versions FROM u WHERE source_rows > 1
