-- Rule report stored by the graph build (the one-to-one rule fails, so nothing else is written).
WITH p AS (
SELECT 'OWNS' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM policies) AS child_rows,
  (SELECT count(*) FROM policies WHERE party_sk IS NULL OR policy_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE party_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'PRODUCT_FOR' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM policies) AS child_rows,
  (SELECT count(*) FROM policies WHERE product_sk IS NULL OR policy_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(product_sk AS BIGINT) AS fk, CAST(policy_sk AS BIGINT) AS pk FROM policies WHERE product_sk IS NOT NULL AND policy_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'HAS_COVERAGE' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM coverage) AS child_rows,
  (SELECT count(*) FROM coverage WHERE policy_sk IS NULL OR coverage_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(coverage_sk AS BIGINT) AS pk FROM coverage WHERE policy_sk IS NOT NULL AND coverage_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'RAISES' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM service_request) AS child_rows,
  (SELECT count(*) FROM service_request WHERE party_sk IS NULL OR service_request_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(party_sk AS BIGINT) AS fk, CAST(service_request_sk AS BIGINT) AS pk FROM service_request WHERE party_sk IS NOT NULL AND service_request_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'GENERATES_CLAIM' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM fact_claim) AS child_rows,
  (SELECT count(*) FROM fact_claim WHERE policy_sk IS NULL OR claim_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(policy_sk AS BIGINT) AS fk, CAST(claim_sk AS BIGINT) AS pk FROM fact_claim WHERE policy_sk IS NOT NULL AND claim_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'HAS_PAYMENT' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM claim_payment) AS child_rows,
  (SELECT count(*) FROM claim_payment WHERE claim_sk IS NULL OR payment_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(claim_sk AS BIGINT) AS fk, CAST(payment_sk AS BIGINT) AS pk FROM claim_payment WHERE claim_sk IS NOT NULL AND payment_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'MAKES_CONTACT' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM route_call_details) AS child_rows,
  (SELECT count(*) FROM route_call_details WHERE customer_sk IS NULL OR route_call_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(customer_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'CLASSIFIES' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM route_call_details) AS child_rows,
  (SELECT count(*) FROM route_call_details WHERE call_type_sk IS NULL OR route_call_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(call_type_sk AS BIGINT) AS fk, CAST(route_call_sk AS BIGINT) AS pk FROM route_call_details WHERE call_type_sk IS NOT NULL AND route_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'HAS_AGENT_EVENT' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM agent_event_details) AS child_rows,
  (SELECT count(*) FROM agent_event_details WHERE route_call_sk IS NULL OR agent_event_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE route_call_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'PERFORMS' AS rel_type, '1:M' AS cardinality,
  (SELECT count(*) FROM agent_event_details) AS child_rows,
  (SELECT count(*) FROM agent_event_details WHERE agent_sk IS NULL OR agent_event_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(agent_sk AS BIGINT) AS fk, CAST(agent_event_sk AS BIGINT) AS pk FROM agent_event_details WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL)))) AS edges
UNION ALL
SELECT 'HAS_TERMINATION' AS rel_type, '1:1' AS cardinality,
  (SELECT count(*) FROM terminate_calls) AS child_rows,
  (SELECT count(*) FROM terminate_calls WHERE route_call_sk IS NULL OR termination_call_sk IS NULL) AS invalid_keys,
  (SELECT count(*) FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL) c WHERE c.fk NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS unmatched_children,
  (SELECT count(*) FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL) p WHERE p.k NOT IN (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL))) AS missing_children,
  (SELECT count(*) FROM (SELECT fk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL) GROUP BY fk HAVING count(*) > 1)) AS duplicate_parent_refs,
  (SELECT count(*) FROM (SELECT DISTINCT fk, pk FROM (SELECT CAST(route_call_sk AS BIGINT) AS fk, CAST(termination_call_sk AS BIGINT) AS pk FROM terminate_calls WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL) WHERE fk IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL)))) AS edges
)
SELECT rel_type, cardinality, invalid_keys, unmatched_children, missing_children, duplicate_parent_refs, edges,
       (cardinality = '1:M' OR (invalid_keys = 0 AND unmatched_children = 0 AND missing_children = 0
                                AND duplicate_parent_refs = 0)) AS passed
FROM p
