-- Key presence and uniqueness per table.
WITH k AS (
SELECT 'party' AS table_name, ['ENG_DQ_REF01'] AS rule_ids,
  (SELECT count(*) FROM party WHERE party_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT party_sk FROM party WHERE party_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM party WHERE party_sk IS NOT NULL GROUP BY party_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'policies' AS table_name, ['ENG_DQ_REF02', 'ENG_DQ_REF03'] AS rule_ids,
  (SELECT count(*) FROM policies WHERE policy_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT policy_sk FROM policies WHERE policy_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM policies WHERE policy_sk IS NOT NULL GROUP BY policy_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'product' AS table_name, ['ENG_DQ_REF04'] AS rule_ids,
  (SELECT count(*) FROM product WHERE product_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT product_sk FROM product WHERE product_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product WHERE product_sk IS NOT NULL GROUP BY product_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'coverage' AS table_name, ['ENG_DQ_REF05'] AS rule_ids,
  (SELECT count(*) FROM coverage WHERE coverage_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT coverage_sk FROM coverage WHERE coverage_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM coverage WHERE coverage_sk IS NOT NULL GROUP BY coverage_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'service_request' AS table_name, ['ENG_DQ_REF07'] AS rule_ids,
  (SELECT count(*) FROM service_request WHERE service_request_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT service_request_sk FROM service_request WHERE service_request_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM service_request WHERE service_request_sk IS NOT NULL GROUP BY service_request_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'fact_claim' AS table_name, ['ENG_DQ_REF09'] AS rule_ids,
  (SELECT count(*) FROM fact_claim WHERE claim_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT claim_sk FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY claim_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'claim_payment' AS table_name, ['ENG_DQ_REF10'] AS rule_ids,
  (SELECT count(*) FROM claim_payment WHERE payment_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT payment_sk FROM claim_payment WHERE payment_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM claim_payment WHERE payment_sk IS NOT NULL GROUP BY payment_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'call_types' AS table_name, ['ENG_DQ_REF06'] AS rule_ids,
  (SELECT count(*) FROM call_types WHERE call_type_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT call_type_sk FROM call_types WHERE call_type_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM call_types WHERE call_type_sk IS NOT NULL GROUP BY call_type_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'agents' AS table_name, ['ENG_DQ_REF11'] AS rule_ids,
  (SELECT count(*) FROM agents WHERE agent_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT agent_sk FROM agents WHERE agent_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM agents WHERE agent_sk IS NOT NULL GROUP BY agent_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'route_call_details' AS table_name, ['ENG_DQ_REF13'] AS rule_ids,
  (SELECT count(*) FROM route_call_details WHERE route_call_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT route_call_sk FROM route_call_details WHERE route_call_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM route_call_details WHERE route_call_sk IS NOT NULL GROUP BY route_call_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'terminate_calls' AS table_name, ['ENG_DQ_REF14'] AS rule_ids,
  (SELECT count(*) FROM terminate_calls WHERE termination_call_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT termination_call_sk FROM terminate_calls WHERE termination_call_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM terminate_calls WHERE termination_call_sk IS NOT NULL GROUP BY termination_call_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
UNION ALL
SELECT 'agent_event_details' AS table_name, ['ENG_DQ_REF12'] AS rule_ids,
  (SELECT count(*) FROM agent_event_details WHERE agent_event_sk IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT agent_event_sk FROM agent_event_details WHERE agent_event_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM agent_event_details WHERE agent_event_sk IS NOT NULL GROUP BY agent_event_sk HAVING count(*) > 1)) AS rows_in_repeated_keys
)
SELECT table_name, rule_ids, null_keys, repeated_keys, CAST(rows_in_repeated_keys AS BIGINT) AS rows_in_repeated_keys, (null_keys = 0 AND repeated_keys = 0) AS passed FROM k
