-- Rows in each bronze table after a complete load (equal to the sources).
SELECT 'party' AS table_name, count(*) AS row_count FROM party
UNION ALL
SELECT 'policies' AS table_name, count(*) AS row_count FROM policies
UNION ALL
SELECT 'product' AS table_name, count(*) AS row_count FROM product
UNION ALL
SELECT 'coverage' AS table_name, count(*) AS row_count FROM coverage
UNION ALL
SELECT 'service_request' AS table_name, count(*) AS row_count FROM service_request
UNION ALL
SELECT 'fact_claim' AS table_name, count(*) AS row_count FROM fact_claim
UNION ALL
SELECT 'claim_payment' AS table_name, count(*) AS row_count FROM claim_payment
UNION ALL
SELECT 'call_types' AS table_name, count(*) AS row_count FROM call_types
UNION ALL
SELECT 'agents' AS table_name, count(*) AS row_count FROM agents
UNION ALL
SELECT 'route_call_details' AS table_name, count(*) AS row_count FROM route_call_details
UNION ALL
SELECT 'terminate_calls' AS table_name, count(*) AS row_count FROM terminate_calls
UNION ALL
SELECT 'agent_event_details' AS table_name, count(*) AS row_count FROM agent_event_details
