-- Every documented foreign key checked against its parent's keys.
SELECT 'policies' AS child_table, 'party_sk' AS child_column, 'party' AS parent_table, 'checked' AS status,
  (SELECT count(party_sk) FROM policies) AS checked_rows,
  (SELECT count(*) FROM policies WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT party_sk) FROM policies WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'service_request' AS child_table, 'party_sk' AS child_column, 'party' AS parent_table, 'checked' AS status,
  (SELECT count(party_sk) FROM service_request) AS checked_rows,
  (SELECT count(*) FROM service_request WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT party_sk) FROM service_request WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'fact_claim' AS child_table, 'party_sk' AS child_column, 'party' AS parent_table, 'checked' AS status,
  (SELECT count(party_sk) FROM fact_claim) AS checked_rows,
  (SELECT count(*) FROM fact_claim WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT party_sk) FROM fact_claim WHERE party_sk IS NOT NULL AND CAST(party_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'route_call_details' AS child_table, 'customer_sk' AS child_column, 'party' AS parent_table, 'checked' AS status,
  (SELECT count(customer_sk) FROM route_call_details) AS checked_rows,
  (SELECT count(*) FROM route_call_details WHERE customer_sk IS NOT NULL AND CAST(customer_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT customer_sk) FROM route_call_details WHERE customer_sk IS NOT NULL AND CAST(customer_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(party_sk AS BIGINT) AS k FROM party WHERE party_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'policies' AS child_table, 'product_sk' AS child_column, 'product' AS parent_table, 'checked' AS status,
  (SELECT count(product_sk) FROM policies) AS checked_rows,
  (SELECT count(*) FROM policies WHERE product_sk IS NOT NULL AND CAST(product_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT product_sk) FROM policies WHERE product_sk IS NOT NULL AND CAST(product_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(product_sk AS BIGINT) AS k FROM product WHERE product_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'policies' AS child_table, 'property_sk' AS child_column, 'property' AS parent_table, 'skipped' AS status, NULL::BIGINT AS checked_rows, NULL::BIGINT AS orphan_rows, NULL::BIGINT AS orphan_values
UNION ALL
SELECT 'coverage' AS child_table, 'policy_sk' AS child_column, 'policies' AS parent_table, 'checked' AS status,
  (SELECT count(policy_sk) FROM coverage) AS checked_rows,
  (SELECT count(*) FROM coverage WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT policy_sk) FROM coverage WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'service_request' AS child_table, 'policy_sk' AS child_column, 'policies' AS parent_table, 'checked' AS status,
  (SELECT count(policy_sk) FROM service_request) AS checked_rows,
  (SELECT count(*) FROM service_request WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT policy_sk) FROM service_request WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'fact_claim' AS child_table, 'policy_sk' AS child_column, 'policies' AS parent_table, 'checked' AS status,
  (SELECT count(policy_sk) FROM fact_claim) AS checked_rows,
  (SELECT count(*) FROM fact_claim WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT policy_sk) FROM fact_claim WHERE policy_sk IS NOT NULL AND CAST(policy_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(policy_sk AS BIGINT) AS k FROM policies WHERE policy_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'claim_payment' AS child_table, 'claim_sk' AS child_column, 'fact_claim' AS parent_table, 'checked' AS status,
  (SELECT count(claim_sk) FROM claim_payment) AS checked_rows,
  (SELECT count(*) FROM claim_payment WHERE claim_sk IS NOT NULL AND CAST(claim_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT claim_sk) FROM claim_payment WHERE claim_sk IS NOT NULL AND CAST(claim_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(claim_sk AS BIGINT) AS k FROM fact_claim WHERE claim_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'route_call_details' AS child_table, 'call_type_sk' AS child_column, 'call_types' AS parent_table, 'checked' AS status,
  (SELECT count(call_type_sk) FROM route_call_details) AS checked_rows,
  (SELECT count(*) FROM route_call_details WHERE call_type_sk IS NOT NULL AND CAST(call_type_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT call_type_sk) FROM route_call_details WHERE call_type_sk IS NOT NULL AND CAST(call_type_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(call_type_sk AS BIGINT) AS k FROM call_types WHERE call_type_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'terminate_calls' AS child_table, 'route_call_sk' AS child_column, 'route_call_details' AS parent_table, 'checked' AS status,
  (SELECT count(route_call_sk) FROM terminate_calls) AS checked_rows,
  (SELECT count(*) FROM terminate_calls WHERE route_call_sk IS NOT NULL AND CAST(route_call_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT route_call_sk) FROM terminate_calls WHERE route_call_sk IS NOT NULL AND CAST(route_call_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'agent_event_details' AS child_table, 'route_call_sk' AS child_column, 'route_call_details' AS parent_table, 'checked' AS status,
  (SELECT count(route_call_sk) FROM agent_event_details) AS checked_rows,
  (SELECT count(*) FROM agent_event_details WHERE route_call_sk IS NOT NULL AND CAST(route_call_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT route_call_sk) FROM agent_event_details WHERE route_call_sk IS NOT NULL AND CAST(route_call_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(route_call_sk AS BIGINT) AS k FROM route_call_details WHERE route_call_sk IS NOT NULL))) AS orphan_values
UNION ALL
SELECT 'agent_event_details' AS child_table, 'agent_sk' AS child_column, 'agents' AS parent_table, 'checked' AS status,
  (SELECT count(agent_sk) FROM agent_event_details) AS checked_rows,
  (SELECT count(*) FROM agent_event_details WHERE agent_sk IS NOT NULL AND CAST(agent_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL))) AS orphan_rows,
  (SELECT count(DISTINCT agent_sk) FROM agent_event_details WHERE agent_sk IS NOT NULL AND CAST(agent_sk AS BIGINT) NOT IN (SELECT k FROM (SELECT DISTINCT CAST(agent_sk AS BIGINT) AS k FROM agents WHERE agent_sk IS NOT NULL))) AS orphan_values
