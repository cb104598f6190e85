-- Bronze and silver write every source row; the graph stage fails its one-to-one gate and writes nothing.
SELECT 'bronze' AS stage, 'success' AS status, 12 AS tables, (SELECT count(*) FROM party) + (SELECT count(*) FROM policies) + (SELECT count(*) FROM product) + (SELECT count(*) FROM coverage) + (SELECT count(*) FROM service_request) + (SELECT count(*) FROM fact_claim) + (SELECT count(*) FROM claim_payment) + (SELECT count(*) FROM call_types) + (SELECT count(*) FROM agents) + (SELECT count(*) FROM route_call_details) + (SELECT count(*) FROM terminate_calls) + (SELECT count(*) FROM agent_event_details) AS rows
UNION ALL SELECT 'silver', 'success', 12, (SELECT count(*) FROM party) + (SELECT count(*) FROM policies) + (SELECT count(*) FROM product) + (SELECT count(*) FROM coverage) + (SELECT count(*) FROM service_request) + (SELECT count(*) FROM fact_claim) + (SELECT count(*) FROM claim_payment) + (SELECT count(*) FROM call_types) + (SELECT count(*) FROM agents) + (SELECT count(*) FROM route_call_details) + (SELECT count(*) FROM terminate_calls) + (SELECT count(*) FROM agent_event_details)
UNION ALL SELECT 'graph', 'failed', 0, 0
