-- Deliveries one by one: every key and foreign key after each delivery's changes.
WITH RECURSIVE links AS (
  SELECT 'OWNS' AS rel, 'policies' AS child, 'party_sk' AS fk_column, policy_sk AS pk, party_sk::BIGINT AS fk, count(*) AS n FROM policies GROUP BY ALL
  UNION ALL
  SELECT 'PRODUCT_FOR' AS rel, 'policies' AS child, 'product_sk' AS fk_column, policy_sk AS pk, product_sk::BIGINT AS fk, count(*) AS n FROM policies GROUP BY ALL
  UNION ALL
  SELECT 'HAS_COVERAGE' AS rel, 'coverage' AS child, 'policy_sk' AS fk_column, coverage_sk AS pk, policy_sk::BIGINT AS fk, count(*) AS n FROM coverage GROUP BY ALL
  UNION ALL
  SELECT 'RAISES' AS rel, 'service_request' AS child, 'party_sk' AS fk_column, service_request_sk AS pk, party_sk::BIGINT AS fk, count(*) AS n FROM service_request GROUP BY ALL
  UNION ALL
  SELECT 'GENERATES_EVENT' AS rel, 'fact_service_request' AS child, 'service_request_sk' AS fk_column, service_fact_sk AS pk, service_request_sk::BIGINT AS fk, count(*) AS n FROM fact_service_request GROUP BY ALL
  UNION ALL
  SELECT 'GENERATES_CLAIM' AS rel, 'fact_claim' AS child, 'policy_sk' AS fk_column, claim_sk AS pk, policy_sk::BIGINT AS fk, count(*) AS n FROM fact_claim GROUP BY ALL
  UNION ALL
  SELECT 'HAS_PAYMENT' AS rel, 'claim_payment' AS child, 'claim_sk' AS fk_column, payment_sk AS pk, claim_sk::BIGINT AS fk, count(*) AS n FROM claim_payment GROUP BY ALL
  UNION ALL
  SELECT 'MAKES_CONTACT' AS rel, 'route_call_details' AS child, 'customer_sk' AS fk_column, route_call_sk AS pk, customer_sk::BIGINT AS fk, count(*) AS n FROM route_call_details GROUP BY ALL
  UNION ALL
  SELECT 'CLASSIFIES' AS rel, 'route_call_details' AS child, 'call_type_sk' AS fk_column, route_call_sk AS pk, call_type_sk::BIGINT AS fk, count(*) AS n FROM route_call_details GROUP BY ALL
  UNION ALL
  SELECT 'HAS_AGENT_EVENT' AS rel, 'agent_event_details' AS child, 'route_call_sk' AS fk_column, agent_event_sk AS pk, route_call_sk::BIGINT AS fk, count(*) AS n FROM agent_event_details GROUP BY ALL
  UNION ALL
  SELECT 'PERFORMS' AS rel, 'agent_event_details' AS child, 'agent_sk' AS fk_column, agent_event_sk AS pk, agent_sk::BIGINT AS fk, count(*) AS n FROM agent_event_details GROUP BY ALL
), keys AS (
  SELECT 'policies' AS name, policy_sk::BIGINT AS k FROM policies WHERE policy_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'party' AS name, party_sk::BIGINT AS k FROM party WHERE party_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'product' AS name, product_sk::BIGINT AS k FROM product WHERE product_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'coverage' AS name, coverage_sk::BIGINT AS k FROM coverage WHERE coverage_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'service_request' AS name, service_request_sk::BIGINT AS k FROM service_request WHERE service_request_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'fact_service_request' AS name, service_fact_sk::BIGINT AS k FROM fact_service_request WHERE service_fact_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'fact_claim' AS name, claim_sk::BIGINT AS k FROM fact_claim WHERE claim_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'claim_payment' AS name, payment_sk::BIGINT AS k FROM claim_payment WHERE payment_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'route_call_details' AS name, route_call_sk::BIGINT AS k FROM route_call_details WHERE route_call_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'call_types' AS name, call_type_sk::BIGINT AS k FROM call_types WHERE call_type_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'agent_event_details' AS name, agent_event_sk::BIGINT AS k FROM agent_event_details WHERE agent_event_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'agents' AS name, agent_sk::BIGINT AS k FROM agents WHERE agent_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'terminate_calls' AS name, termination_call_sk::BIGINT AS k FROM terminate_calls WHERE termination_call_sk IS NOT NULL GROUP BY ALL

  UNION ALL
  SELECT 'terminate_calls', termination_call_sk FROM terminate_calls WHERE termination_call_sk IS NOT NULL GROUP BY ALL
), change AS (
  SELECT DISTINCT delivery_no, change_sk, table_name, change_cd, column_name,
    CASE table_name WHEN 'policies' THEN policy_sk WHEN 'terminate_calls' THEN termination_call_sk WHEN 'party' THEN party_sk WHEN 'product' THEN product_sk WHEN 'coverage' THEN coverage_sk WHEN 'service_request' THEN service_request_sk WHEN 'fact_service_request' THEN service_fact_sk WHEN 'fact_claim' THEN claim_sk WHEN 'claim_payment' THEN payment_sk WHEN 'route_call_details' THEN route_call_sk WHEN 'agent_event_details' THEN agent_event_sk WHEN 'agents' THEN agent_sk WHEN 'terminate_calls' THEN termination_call_sk END AS k,
    CASE column_name WHEN 'agent_sk' THEN agent_sk WHEN 'claim_sk' THEN claim_sk WHEN 'customer_sk' THEN customer_sk WHEN 'party_sk' THEN party_sk WHEN 'policy_sk' THEN policy_sk WHEN 'product_sk' THEN product_sk WHEN 'route_call_sk' THEN route_call_sk WHEN 'service_request_sk' THEN service_request_sk END AS new_fk
  FROM source_change
), numbers AS (SELECT 1 AS d UNION SELECT delivery_no FROM source_change),
withdrawn AS (SELECT d, table_name, k FROM numbers JOIN change ON delivery_no <= d AND change_cd = 'WITHDRAW' GROUP BY ALL),
relinked AS (
  SELECT d, table_name, column_name, k, max_by(struct_pack(v := new_fk), (delivery_no, change_sk)).v AS new_fk
  FROM numbers JOIN change ON delivery_no <= d AND change_cd = 'RELINK' GROUP BY ALL
), node AS (
  SELECT d, name, keys.k FROM numbers CROSS JOIN keys
  WHERE NOT EXISTS (FROM withdrawn w WHERE w.d = numbers.d AND w.table_name = name AND w.k = keys.k)
), link AS (
  SELECT numbers.d, rel, pk, n, CASE WHEN r.k IS NULL THEN fk ELSE r.new_fk END AS fk
  FROM numbers CROSS JOIN links
  LEFT JOIN relinked r ON r.d = numbers.d AND r.table_name = child AND r.column_name = fk_column AND r.k = pk
  WHERE NOT EXISTS (FROM withdrawn w WHERE w.d = numbers.d AND w.table_name = child AND w.k = pk)
), parent(rel, name, one_to_one) AS (VALUES
  ('OWNS', 'party', false),
  ('PRODUCT_FOR', 'product', false),
  ('HAS_COVERAGE', 'policies', false),
  ('RAISES', 'party', false),
  ('GENERATES_EVENT', 'service_request', false),
  ('GENERATES_CLAIM', 'policies', false),
  ('HAS_PAYMENT', 'fact_claim', false),
  ('MAKES_CONTACT', 'party', false),
  ('CLASSIFIES', 'call_types', false),
  ('HAS_AGENT_EVENT', 'route_call_details', false),
  ('PERFORMS', 'agents', false)
), edge AS (
  SELECT DISTINCT link.d, rel, fk, pk FROM link JOIN parent USING (rel) JOIN node ON node.d = link.d AND node.name = parent.name AND k = fk
  WHERE pk IS NOT NULL
), latest AS (SELECT max(d) AS d FROM numbers)
SELECT 'node' AS kind, name, k::VARCHAR AS source_id, NULL::VARCHAR AS target_id FROM node GROUP BY name, k HAVING max(d) < (FROM latest)
UNION ALL
SELECT 'edge', rel, fk::VARCHAR, pk::VARCHAR FROM edge GROUP BY rel, fk, pk HAVING NOT bool_or(d = (FROM latest))
