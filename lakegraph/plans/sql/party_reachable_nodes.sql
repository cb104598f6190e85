-- Nodes reachable from each party along parent-to-child edges (the rule graph is acyclic, depth <= 3).
WITH party_k AS (SELECT DISTINCT party_sk AS k FROM party WHERE party_sk IS NOT NULL),
pol_k AS (SELECT DISTINCT policy_sk AS k FROM policies WHERE policy_sk IS NOT NULL),
claim_k AS (SELECT DISTINCT claim_sk AS k FROM fact_claim WHERE claim_sk IS NOT NULL),
call_k AS (SELECT DISTINCT route_call_sk AS k FROM route_call_details WHERE route_call_sk IS NOT NULL),
owns AS (SELECT DISTINCT party_sk AS a, policy_sk AS b FROM policies WHERE policy_sk IS NOT NULL AND party_sk IN (SELECT k FROM party_k)),
cov AS (SELECT DISTINCT policy_sk AS a, coverage_sk AS b FROM coverage WHERE coverage_sk IS NOT NULL AND policy_sk IN (SELECT k FROM pol_k)),
raises AS (SELECT DISTINCT party_sk AS a, service_request_sk AS b FROM service_request WHERE service_request_sk IS NOT NULL AND party_sk IN (SELECT k FROM party_k)),
gen AS (SELECT DISTINCT policy_sk AS a, claim_sk AS b FROM fact_claim WHERE claim_sk IS NOT NULL AND policy_sk IN (SELECT k FROM pol_k)),
pay AS (SELECT DISTINCT claim_sk AS a, payment_sk AS b FROM claim_payment WHERE payment_sk IS NOT NULL AND claim_sk IN (SELECT k FROM claim_k)),
contact AS (SELECT DISTINCT customer_sk AS a, route_call_sk AS b FROM route_call_details WHERE route_call_sk IS NOT NULL AND customer_sk IN (SELECT k FROM party_k)),
aev AS (SELECT DISTINCT route_call_sk AS a, agent_event_sk AS b FROM agent_event_details WHERE agent_event_sk IS NOT NULL AND route_call_sk IN (SELECT k FROM call_k)),
term AS (SELECT DISTINCT route_call_sk AS a, termination_call_sk AS b FROM terminate_calls WHERE termination_call_sk IS NOT NULL AND route_call_sk IN (SELECT k FROM call_k)),
r AS (
  SELECT a AS p, 'Policy' AS label, b AS n FROM owns
  UNION SELECT o.a, 'Coverage', c.b FROM owns o JOIN cov c ON o.b = c.a
  UNION SELECT o.a, 'FactClaim', g.b FROM owns o JOIN gen g ON o.b = g.a
  UNION SELECT o.a, 'ClaimPayment', y.b FROM owns o JOIN gen g ON o.b = g.a JOIN pay y ON g.b = y.a
  UNION SELECT a, 'ServiceRequest', b FROM raises
  UNION SELECT a, 'RouteCallDetail', b FROM contact
  UNION SELECT c.a, 'AgentEventDetail', e.b FROM contact c JOIN aev e ON c.b = e.a
  UNION SELECT c.a, 'TerminationCallDetail', t.b FROM contact c JOIN term t ON c.b = t.a)
SELECT CAST(p AS VARCHAR) AS party_id, label, count(DISTINCT n) AS reachable FROM r GROUP BY 1, 2
