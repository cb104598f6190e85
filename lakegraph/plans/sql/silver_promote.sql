-- Bronze and silver row counts after a plain copy.
SELECT 'party' AS table_name, 'bronze.party' AS bronze_table, 'silver.party' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM party
UNION ALL
SELECT 'policies' AS table_name, 'bronze.policies' AS bronze_table, 'silver.policies' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM policies
UNION ALL
SELECT 'product' AS table_name, 'bronze.product' AS bronze_table, 'silver.product' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM product
UNION ALL
SELECT 'coverage' AS table_name, 'bronze.coverage' AS bronze_table, 'silver.coverage' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM coverage
UNION ALL
SELECT 'service_request' AS table_name, 'bronze.service_request' AS bronze_table, 'silver.service_request' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM service_request
UNION ALL
SELECT 'fact_claim' AS table_name, 'bronze.fact_claim' AS bronze_table, 'silver.fact_claim' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM fact_claim
UNION ALL
SELECT 'claim_payment' AS table_name, 'bronze.claim_payment' AS bronze_table, 'silver.claim_payment' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM claim_payment
UNION ALL
SELECT 'call_types' AS table_name, 'bronze.call_types' AS bronze_table, 'silver.call_types' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM call_types
UNION ALL
SELECT 'agents' AS table_name, 'bronze.agents' AS bronze_table, 'silver.agents' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM agents
UNION ALL
SELECT 'route_call_details' AS table_name, 'bronze.route_call_details' AS bronze_table, 'silver.route_call_details' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM route_call_details
UNION ALL
SELECT 'terminate_calls' AS table_name, 'bronze.terminate_calls' AS bronze_table, 'silver.terminate_calls' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM terminate_calls
UNION ALL
SELECT 'agent_event_details' AS table_name, 'bronze.agent_event_details' AS bronze_table, 'silver.agent_event_details' AS silver_table, count(*) AS bronze_rows, count(*) AS silver_rows FROM agent_event_details
