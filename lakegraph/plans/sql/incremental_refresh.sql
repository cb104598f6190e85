-- Each table's keys and foreign keys as of every delivery.
WITH first AS (
  SELECT 'party' AS name, party_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM party GROUP BY ALL
  UNION ALL
  SELECT 'policies' AS name, policy_sk AS k, {'party_sk': party_sk, 'product_sk': product_sk, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM policies GROUP BY ALL
  UNION ALL
  SELECT 'product' AS name, product_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM product GROUP BY ALL
  UNION ALL
  SELECT 'coverage' AS name, coverage_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': policy_sk, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM coverage GROUP BY ALL
  UNION ALL
  SELECT 'service_request' AS name, service_request_sk AS k, {'party_sk': party_sk, 'product_sk': NULL::BIGINT, 'policy_sk': policy_sk, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM service_request GROUP BY ALL
  UNION ALL
  SELECT 'fact_claim' AS name, claim_sk AS k, {'party_sk': party_sk, 'product_sk': NULL::BIGINT, 'policy_sk': policy_sk, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM fact_claim GROUP BY ALL
  UNION ALL
  SELECT 'claim_payment' AS name, payment_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': claim_sk, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM claim_payment GROUP BY ALL
  UNION ALL
  SELECT 'call_types' AS name, NULL::BIGINT AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM call_types GROUP BY ALL
  UNION ALL
  SELECT 'agents' AS name, agent_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM agents GROUP BY ALL
  UNION ALL
  SELECT 'route_call_details' AS name, route_call_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': customer_sk, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM route_call_details GROUP BY ALL
  UNION ALL
  SELECT 'terminate_calls' AS name, termination_call_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': route_call_sk, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM terminate_calls GROUP BY ALL
  UNION ALL
  SELECT 'agent_event_details' AS name, agent_event_sk AS k, {'party_sk': NULL::BIGINT, 'product_sk': NULL::BIGINT, 'policy_sk': NULL::BIGINT, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': agent_sk, 'route_call_sk': route_call_sk, 'service_request_sk': NULL::BIGINT} AS refs, count(*) AS n FROM agent_event_details GROUP BY ALL
  UNION ALL
  SELECT 'fact_service_request' AS name, service_fact_sk AS k, {'party_sk': party_sk, 'product_sk': NULL::BIGINT, 'policy_sk': policy_sk, 'claim_sk': NULL::BIGINT, 'customer_sk': NULL::BIGINT, 'agent_sk': NULL::BIGINT, 'route_call_sk': NULL::BIGINT, 'service_request_sk': service_request_sk} AS refs, count(*) AS n FROM fact_service_request GROUP BY ALL
), change AS (SELECT DISTINCT delivery_no, change_sk, table_name, change_cd, column_name, CASE table_name WHEN 'party' THEN party_sk WHEN 'policies' THEN policy_sk WHEN 'product' THEN product_sk WHEN 'coverage' THEN coverage_sk WHEN 'service_request' THEN service_request_sk WHEN 'fact_claim' THEN claim_sk WHEN 'claim_payment' THEN payment_sk WHEN 'agents' THEN agent_sk WHEN 'route_call_details' THEN route_call_sk WHEN 'terminate_calls' THEN termination_call_sk WHEN 'agent_event_details' THEN agent_event_sk WHEN 'fact_service_request' THEN service_fact_sk END AS k,
  CASE column_name WHEN 'party_sk' THEN party_sk WHEN 'product_sk' THEN product_sk WHEN 'policy_sk' THEN policy_sk WHEN 'claim_sk' THEN claim_sk WHEN 'customer_sk' THEN customer_sk WHEN 'agent_sk' THEN agent_sk WHEN 'route_call_sk' THEN route_call_sk WHEN 'service_request_sk' THEN service_request_sk END AS new_fk FROM source_change),
numbers AS (SELECT 1 AS d UNION SELECT delivery_no FROM source_change),
gone AS (SELECT d, table_name AS name, k FROM numbers JOIN change ON delivery_no <= d WHERE change_cd = 'WITHDRAW' AND k IS NOT NULL GROUP BY ALL),
relinked AS (SELECT d, table_name AS name, k, column_name AS c, max_by({'v': new_fk}, (delivery_no, change_sk)) AS last
  FROM numbers JOIN change ON delivery_no <= d WHERE change_cd = 'RELINK' AND k IS NOT NULL GROUP BY ALL),
state AS (
  SELECT numbers.d, f.name, f.k, n, gone.k IS NOT NULL AS gone,
    [CASE WHEN r_party_sk.k IS NULL OR f.name NOT IN ('policies', 'service_request', 'fact_claim', 'fact_service_request') THEN refs.party_sk ELSE r_party_sk.last.v END, CASE WHEN r_product_sk.k IS NULL OR f.name NOT IN ('policies') THEN refs.product_sk ELSE r_product_sk.last.v END, CASE WHEN r_policy_sk.k IS NULL OR f.name NOT IN ('coverage', 'service_request', 'fact_claim', 'fact_service_request') THEN refs.policy_sk ELSE r_policy_sk.last.v END, CASE WHEN r_claim_sk.k IS NULL OR f.name NOT IN ('claim_payment') THEN refs.claim_sk ELSE r_claim_sk.last.v END, CASE WHEN r_customer_sk.k IS NULL OR f.name NOT IN ('route_call_details') THEN refs.customer_sk ELSE r_customer_sk.last.v END, CASE WHEN r_agent_sk.k IS NULL OR f.name NOT IN ('agent_event_details') THEN refs.agent_sk ELSE r_agent_sk.last.v END, CASE WHEN r_route_call_sk.k IS NULL OR f.name NOT IN ('terminate_calls', 'agent_event_details') THEN refs.route_call_sk ELSE r_route_call_sk.last.v END, CASE WHEN r_service_request_sk.k IS NULL OR f.name NOT IN ('fact_service_request') THEN refs.service_request_sk ELSE r_service_request_sk.last.v END] AS refs, refs AS original
  FROM numbers CROSS JOIN first f LEFT JOIN gone ON gone.d = numbers.d AND gone.name = f.name AND gone.k = f.k
    LEFT JOIN relinked r_party_sk ON r_party_sk.d = numbers.d AND r_party_sk.name = f.name AND r_party_sk.k = f.k AND r_party_sk.c = 'party_sk'
    LEFT JOIN relinked r_product_sk ON r_product_sk.d = numbers.d AND r_product_sk.name = f.name AND r_product_sk.k = f.k AND r_product_sk.c = 'product_sk'
    LEFT JOIN relinked r_policy_sk ON r_policy_sk.d = numbers.d AND r_policy_sk.name = f.name AND r_policy_sk.k = f.k AND r_policy_sk.c = 'policy_sk'
    LEFT JOIN relinked r_claim_sk ON r_claim_sk.d = numbers.d AND r_claim_sk.name = f.name AND r_claim_sk.k = f.k AND r_claim_sk.c = 'claim_sk'
    LEFT JOIN relinked r_customer_sk ON r_customer_sk.d = numbers.d AND r_customer_sk.name = f.name AND r_customer_sk.k = f.k AND r_customer_sk.c = 'customer_sk'
    LEFT JOIN relinked r_agent_sk ON r_agent_sk.d = numbers.d AND r_agent_sk.name = f.name AND r_agent_sk.k = f.k AND r_agent_sk.c = 'agent_sk'
    LEFT JOIN relinked r_route_call_sk ON r_route_call_sk.d = numbers.d AND r_route_call_sk.name = f.name AND r_route_call_sk.k = f.k AND r_route_call_sk.c = 'route_call_sk'
    LEFT JOIN relinked r_service_request_sk ON r_service_request_sk.d = numbers.d AND r_service_request_sk.name = f.name AND r_service_request_sk.k = f.k AND r_service_request_sk.c = 'service_request_sk'
), steps AS (
  SELECT *, lag(refs) OVER w AS refs_before, lag(gone) OVER w AS gone_before FROM state WINDOW w AS (PARTITION BY name, k, original ORDER BY d)
)
SELECT d AS delivery_no, name AS table_name, coalesce(sum(n) FILTER (NOT gone_before), 0)::BIGINT AS rows_before,
  coalesce(sum(n) FILTER (gone AND NOT gone_before), 0)::BIGINT AS withdrawn,
  coalesce(sum(n) FILTER (NOT gone AND refs IS DISTINCT FROM refs_before), 0)::BIGINT AS relinked,
  coalesce(sum(n) FILTER (NOT gone), 0)::BIGINT AS rows_after
FROM steps WHERE d > 1 GROUP BY ALL
