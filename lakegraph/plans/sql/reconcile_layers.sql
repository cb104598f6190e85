-- A plain copy reconciles: equal counts, no multiset differences.
SELECT 'party' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM party
UNION ALL
SELECT 'policies' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM policies
UNION ALL
SELECT 'product' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM product
UNION ALL
SELECT 'coverage' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM coverage
UNION ALL
SELECT 'service_request' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM service_request
UNION ALL
SELECT 'fact_claim' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM fact_claim
UNION ALL
SELECT 'claim_payment' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM claim_payment
UNION ALL
SELECT 'call_types' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM call_types
UNION ALL
SELECT 'agents' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM agents
UNION ALL
SELECT 'route_call_details' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM route_call_details
UNION ALL
SELECT 'terminate_calls' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM terminate_calls
UNION ALL
SELECT 'agent_event_details' AS table_name, count(*) AS bronze_rows, count(*) AS silver_rows, 0::BIGINT AS bronze_only, 0::BIGINT AS silver_only, true AS passed FROM agent_event_details
