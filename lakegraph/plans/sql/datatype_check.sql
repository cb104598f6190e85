-- Values failing their declared type (claim text dates and amounts) or maximum length.
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'enterprise_customer_id' AS column_name, CAST(enterprise_customer_id AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(enterprise_customer_id) > 100
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'party_bk' AS column_name, CAST(party_bk AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(party_bk) > 100
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'party_name' AS column_name, CAST(party_name AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(party_name) > 255
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'first_name' AS column_name, CAST(first_name AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(first_name) > 100
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'last_name' AS column_name, CAST(last_name AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(last_name) > 100
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'email_address' AS column_name, CAST(email_address AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(email_address) > 255
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'phone_number' AS column_name, CAST(phone_number AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(phone_number) > 50
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'party_status_cd' AS column_name, CAST(party_status_cd AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(party_status_cd) > 20
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'party_type_cd' AS column_name, CAST(party_type_cd AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(party_type_cd) > 20
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'preferred_language_cd' AS column_name, CAST(preferred_language_cd AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(preferred_language_cd) > 10
UNION ALL
SELECT 'party' AS table_name, CAST(party_sk AS VARCHAR) AS row_key, 'current_ind' AS column_name, CAST(current_ind AS VARCHAR) AS value, 'length' AS reason FROM party WHERE length(current_ind) > 1
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'enterprise_policy_id' AS column_name, CAST(enterprise_policy_id AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(enterprise_policy_id) > 100
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'policy_bk' AS column_name, CAST(policy_bk AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(policy_bk) > 100
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'policy_number' AS column_name, CAST(policy_number AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(policy_number) > 100
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'policy_type_cd' AS column_name, CAST(policy_type_cd AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(policy_type_cd) > 50
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'policy_status_cd' AS column_name, CAST(policy_status_cd AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(policy_status_cd) > 20
UNION ALL
SELECT 'policies' AS table_name, CAST(policy_sk AS VARCHAR) AS row_key, 'current_ind' AS column_name, CAST(current_ind AS VARCHAR) AS value, 'length' AS reason FROM policies WHERE length(current_ind) > 1
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'enterprise_product_id' AS column_name, CAST(enterprise_product_id AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(enterprise_product_id) > 100
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'product_bk' AS column_name, CAST(product_bk AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(product_bk) > 100
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'product_code' AS column_name, CAST(product_code AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(product_code) > 50
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'product_name' AS column_name, CAST(product_name AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(product_name) > 255
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'product_category_cd' AS column_name, CAST(product_category_cd AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(product_category_cd) > 50
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'lob_cd' AS column_name, CAST(lob_cd AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(lob_cd) > 50
UNION ALL
SELECT 'product' AS table_name, CAST(product_sk AS VARCHAR) AS row_key, 'active_ind' AS column_name, CAST(active_ind AS VARCHAR) AS value, 'length' AS reason FROM product WHERE length(active_ind) > 1
UNION ALL
SELECT 'coverage' AS table_name, CAST(coverage_sk AS VARCHAR) AS row_key, 'coverage_code' AS column_name, CAST(coverage_code AS VARCHAR) AS value, 'length' AS reason FROM coverage WHERE length(coverage_code) > 50
UNION ALL
SELECT 'coverage' AS table_name, CAST(coverage_sk AS VARCHAR) AS row_key, 'coverage_name' AS column_name, CAST(coverage_name AS VARCHAR) AS value, 'length' AS reason FROM coverage WHERE length(coverage_name) > 255
UNION ALL
SELECT 'coverage' AS table_name, CAST(coverage_sk AS VARCHAR) AS row_key, 'coverage_type_cd' AS column_name, CAST(coverage_type_cd AS VARCHAR) AS value, 'length' AS reason FROM coverage WHERE length(coverage_type_cd) > 50
UNION ALL
SELECT 'service_request' AS table_name, CAST(service_request_sk AS VARCHAR) AS row_key, 'request_number' AS column_name, CAST(request_number AS VARCHAR) AS value, 'length' AS reason FROM service_request WHERE length(request_number) > 100
UNION ALL
SELECT 'service_request' AS table_name, CAST(service_request_sk AS VARCHAR) AS row_key, 'request_type_cd' AS column_name, CAST(request_type_cd AS VARCHAR) AS value, 'length' AS reason FROM service_request WHERE length(request_type_cd) > 50
UNION ALL
SELECT 'service_request' AS table_name, CAST(service_request_sk AS VARCHAR) AS row_key, 'request_status_cd' AS column_name, CAST(request_status_cd AS VARCHAR) AS value, 'length' AS reason FROM service_request WHERE length(request_status_cd) > 20
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'enterprise_claim_id' AS column_name, CAST(enterprise_claim_id AS VARCHAR) AS value, 'length' AS reason FROM fact_claim WHERE length(enterprise_claim_id) > 100
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'claim_number' AS column_name, CAST(claim_number AS VARCHAR) AS value, 'length' AS reason FROM fact_claim WHERE length(claim_number) > 100
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'claim_type_cd' AS column_name, CAST(claim_type_cd AS VARCHAR) AS value, 'length' AS reason FROM fact_claim WHERE length(claim_type_cd) > 50
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'claim_status_cd' AS column_name, CAST(claim_status_cd AS VARCHAR) AS value, 'length' AS reason FROM fact_claim WHERE length(claim_status_cd) > 20
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'loss_dt' AS column_name, loss_dt AS value, 'type' AS reason FROM fact_claim WHERE loss_dt IS NOT NULL AND NOT (regexp_full_match(loss_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(loss_dt, '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'reported_dt' AS column_name, reported_dt AS value, 'type' AS reason FROM fact_claim WHERE reported_dt IS NOT NULL AND NOT (regexp_full_match(reported_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(reported_dt, '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'closed_dt' AS column_name, closed_dt AS value, 'type' AS reason FROM fact_claim WHERE closed_dt IS NOT NULL AND NOT (regexp_full_match(closed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(closed_dt, '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'claimed_amt' AS column_name, claimed_amt AS value, 'type' AS reason FROM fact_claim WHERE claimed_amt IS NOT NULL AND NOT (regexp_full_match(claimed_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'approved_amt' AS column_name, approved_amt AS value, 'type' AS reason FROM fact_claim WHERE approved_amt IS NOT NULL AND NOT (regexp_full_match(approved_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'settlement_amt' AS column_name, settlement_amt AS value, 'type' AS reason FROM fact_claim WHERE settlement_amt IS NOT NULL AND NOT (regexp_full_match(settlement_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?'))
UNION ALL
SELECT 'fact_claim' AS table_name, CAST(claim_sk AS VARCHAR) AS row_key, 'fraud_ind' AS column_name, CAST(fraud_ind AS VARCHAR) AS value, 'length' AS reason FROM fact_claim WHERE length(fraud_ind) > 1
UNION ALL
SELECT 'claim_payment' AS table_name, CAST(payment_sk AS VARCHAR) AS row_key, 'payment_number' AS column_name, CAST(payment_number AS VARCHAR) AS value, 'length' AS reason FROM claim_payment WHERE length(payment_number) > 100
UNION ALL
SELECT 'claim_payment' AS table_name, CAST(payment_sk AS VARCHAR) AS row_key, 'payment_status_cd' AS column_name, CAST(payment_status_cd AS VARCHAR) AS value, 'length' AS reason FROM claim_payment WHERE length(payment_status_cd) > 20
UNION ALL
SELECT 'claim_payment' AS table_name, CAST(payment_sk AS VARCHAR) AS row_key, 'payment_type_cd' AS column_name, CAST(payment_type_cd AS VARCHAR) AS value, 'length' AS reason FROM claim_payment WHERE length(payment_type_cd) > 20
UNION ALL
SELECT 'call_types' AS table_name, CAST(call_type_sk AS VARCHAR) AS row_key, 'call_type_cd' AS column_name, CAST(call_type_cd AS VARCHAR) AS value, 'length' AS reason FROM call_types WHERE length(call_type_cd) > 32
UNION ALL
SELECT 'call_types' AS table_name, CAST(call_type_sk AS VARCHAR) AS row_key, 'call_type_name' AS column_name, CAST(call_type_name AS VARCHAR) AS value, 'length' AS reason FROM call_types WHERE length(call_type_name) > 255
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'agent_id' AS column_name, CAST(agent_id AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(agent_id) > 100
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'agent_name' AS column_name, CAST(agent_name AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(agent_name) > 255
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'team_name' AS column_name, CAST(team_name AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(team_name) > 100
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'manager_name' AS column_name, CAST(manager_name AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(manager_name) > 255
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'agent_status_cd' AS column_name, CAST(agent_status_cd AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(agent_status_cd) > 20
UNION ALL
SELECT 'agents' AS table_name, CAST(agent_sk AS VARCHAR) AS row_key, 'region_cd' AS column_name, CAST(region_cd AS VARCHAR) AS value, 'length' AS reason FROM agents WHERE length(region_cd) > 50
UNION ALL
SELECT 'route_call_details' AS table_name, CAST(route_call_sk AS VARCHAR) AS row_key, 'contact_id' AS column_name, CAST(contact_id AS VARCHAR) AS value, 'length' AS reason FROM route_call_details WHERE length(contact_id) > 100
UNION ALL
SELECT 'route_call_details' AS table_name, CAST(route_call_sk AS VARCHAR) AS row_key, 'routing_queue_cd' AS column_name, CAST(routing_queue_cd AS VARCHAR) AS value, 'length' AS reason FROM route_call_details WHERE length(routing_queue_cd) > 100
UNION ALL
SELECT 'route_call_details' AS table_name, CAST(route_call_sk AS VARCHAR) AS row_key, 'routing_profile_cd' AS column_name, CAST(routing_profile_cd AS VARCHAR) AS value, 'length' AS reason FROM route_call_details WHERE length(routing_profile_cd) > 100
UNION ALL
SELECT 'route_call_details' AS table_name, CAST(route_call_sk AS VARCHAR) AS row_key, 'channel_cd' AS column_name, CAST(channel_cd AS VARCHAR) AS value, 'length' AS reason FROM route_call_details WHERE length(channel_cd) > 20
UNION ALL
SELECT 'route_call_details' AS table_name, CAST(route_call_sk AS VARCHAR) AS row_key, 'transfer_ind' AS column_name, CAST(transfer_ind AS VARCHAR) AS value, 'length' AS reason FROM route_call_details WHERE length(transfer_ind) > 1
