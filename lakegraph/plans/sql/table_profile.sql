-- Exact per-column profile of every table.
SELECT 'party' AS table_name, 'party_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(party_sk) AS nulls, count(DISTINCT party_sk) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'enterprise_customer_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(enterprise_customer_id) AS nulls, count(DISTINCT enterprise_customer_id) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'party_bk' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(party_bk) AS nulls, count(DISTINCT party_bk) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'party_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(party_name) AS nulls, count(DISTINCT party_name) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'first_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(first_name) AS nulls, count(DISTINCT first_name) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'last_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(last_name) AS nulls, count(DISTINCT last_name) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'date_of_birth' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(date_of_birth) AS nulls, count(DISTINCT date_of_birth) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'email_address' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(email_address) AS nulls, count(DISTINCT email_address) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'phone_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(phone_number) AS nulls, count(DISTINCT phone_number) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'party_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(party_status_cd) AS nulls, count(DISTINCT party_status_cd) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'party_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(party_type_cd) AS nulls, count(DISTINCT party_type_cd) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'preferred_language_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(preferred_language_cd) AS nulls, count(DISTINCT preferred_language_cd) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'effective_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(effective_dtm) AS nulls, count(DISTINCT effective_dtm) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'expiry_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(expiry_dtm) AS nulls, count(DISTINCT expiry_dtm) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'current_ind' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(current_ind) AS nulls, count(DISTINCT current_ind) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'created_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(created_dtm) AS nulls, count(DISTINCT created_dtm) AS distinct_values FROM party
UNION ALL
SELECT 'party' AS table_name, 'updated_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(updated_dtm) AS nulls, count(DISTINCT updated_dtm) AS distinct_values FROM party
UNION ALL
SELECT 'policies' AS table_name, 'policy_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(policy_sk) AS nulls, count(DISTINCT policy_sk) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'enterprise_policy_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(enterprise_policy_id) AS nulls, count(DISTINCT enterprise_policy_id) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_bk' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(policy_bk) AS nulls, count(DISTINCT policy_bk) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'party_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(party_sk) AS nulls, count(DISTINCT party_sk) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'product_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(product_sk) AS nulls, count(DISTINCT product_sk) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'property_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(property_sk) AS nulls, count(DISTINCT property_sk) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(policy_number) AS nulls, count(DISTINCT policy_number) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(policy_type_cd) AS nulls, count(DISTINCT policy_type_cd) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(policy_status_cd) AS nulls, count(DISTINCT policy_status_cd) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_start_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(policy_start_dt) AS nulls, count(DISTINCT policy_start_dt) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'policy_end_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(policy_end_dt) AS nulls, count(DISTINCT policy_end_dt) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'annual_premium_amt' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS rows, count(*) - count(annual_premium_amt) AS nulls, count(DISTINCT annual_premium_amt) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'effective_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(effective_dtm) AS nulls, count(DISTINCT effective_dtm) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'expiry_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(expiry_dtm) AS nulls, count(DISTINCT expiry_dtm) AS distinct_values FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'current_ind' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(current_ind) AS nulls, count(DISTINCT current_ind) AS distinct_values FROM policies
UNION ALL
SELECT 'product' AS table_name, 'product_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(product_sk) AS nulls, count(DISTINCT product_sk) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'enterprise_product_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(enterprise_product_id) AS nulls, count(DISTINCT enterprise_product_id) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_bk' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(product_bk) AS nulls, count(DISTINCT product_bk) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(product_code) AS nulls, count(DISTINCT product_code) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(product_name) AS nulls, count(DISTINCT product_name) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_category_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(product_category_cd) AS nulls, count(DISTINCT product_category_cd) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'lob_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(lob_cd) AS nulls, count(DISTINCT lob_cd) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'active_ind' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(active_ind) AS nulls, count(DISTINCT active_ind) AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'effective_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(effective_dt) AS nulls, count(DISTINCT effective_dt) AS distinct_values FROM product
UNION ALL
SELECT 'coverage' AS table_name, 'coverage_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(coverage_sk) AS nulls, count(DISTINCT coverage_sk) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'policy_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(policy_sk) AS nulls, count(DISTINCT policy_sk) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'coverage_code' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(coverage_code) AS nulls, count(DISTINCT coverage_code) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'coverage_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(coverage_name) AS nulls, count(DISTINCT coverage_name) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'coverage_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(coverage_type_cd) AS nulls, count(DISTINCT coverage_type_cd) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'coverage_limit_amt' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS rows, count(*) - count(coverage_limit_amt) AS nulls, count(DISTINCT coverage_limit_amt) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'deductible_amt' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS rows, count(*) - count(deductible_amt) AS nulls, count(DISTINCT deductible_amt) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'effective_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(effective_dt) AS nulls, count(DISTINCT effective_dt) AS distinct_values FROM coverage
UNION ALL
SELECT 'coverage' AS table_name, 'expiration_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(expiration_dt) AS nulls, count(DISTINCT expiration_dt) AS distinct_values FROM coverage
UNION ALL
SELECT 'service_request' AS table_name, 'service_request_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(service_request_sk) AS nulls, count(DISTINCT service_request_sk) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'party_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(party_sk) AS nulls, count(DISTINCT party_sk) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'policy_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(policy_sk) AS nulls, count(DISTINCT policy_sk) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'request_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(request_number) AS nulls, count(DISTINCT request_number) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'request_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(request_type_cd) AS nulls, count(DISTINCT request_type_cd) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'request_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(request_status_cd) AS nulls, count(DISTINCT request_status_cd) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'opened_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(opened_dtm) AS nulls, count(DISTINCT opened_dtm) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'closed_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(closed_dtm) AS nulls, count(DISTINCT closed_dtm) AS distinct_values FROM service_request
UNION ALL
SELECT 'service_request' AS table_name, 'resolution_hrs' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(resolution_hrs) AS nulls, count(DISTINCT resolution_hrs) AS distinct_values FROM service_request
UNION ALL
SELECT 'fact_claim' AS table_name, 'claim_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(claim_sk) AS nulls, count(DISTINCT claim_sk) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'enterprise_claim_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(enterprise_claim_id) AS nulls, count(DISTINCT enterprise_claim_id) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'policy_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(policy_sk) AS nulls, count(DISTINCT policy_sk) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'party_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(party_sk) AS nulls, count(DISTINCT party_sk) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'claim_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(claim_number) AS nulls, count(DISTINCT claim_number) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'claim_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(claim_type_cd) AS nulls, count(DISTINCT claim_type_cd) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'claim_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(claim_status_cd) AS nulls, count(DISTINCT claim_status_cd) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'loss_dt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(loss_dt) AS nulls, count(DISTINCT loss_dt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'reported_dt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(reported_dt) AS nulls, count(DISTINCT reported_dt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'closed_dt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(closed_dt) AS nulls, count(DISTINCT closed_dt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'claimed_amt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(claimed_amt) AS nulls, count(DISTINCT claimed_amt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'approved_amt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(approved_amt) AS nulls, count(DISTINCT approved_amt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'settlement_amt' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(settlement_amt) AS nulls, count(DISTINCT settlement_amt) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'fact_claim' AS table_name, 'fraud_ind' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(fraud_ind) AS nulls, count(DISTINCT fraud_ind) AS distinct_values FROM fact_claim
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(payment_sk) AS nulls, count(DISTINCT payment_sk) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'claim_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(claim_sk) AS nulls, count(DISTINCT claim_sk) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_number' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(payment_number) AS nulls, count(DISTINCT payment_number) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_amt' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS rows, count(*) - count(payment_amt) AS nulls, count(DISTINCT payment_amt) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_dt' AS column_name, 'date' AS data_type, count(*) AS rows, count(*) - count(payment_dt) AS nulls, count(DISTINCT payment_dt) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(payment_status_cd) AS nulls, count(DISTINCT payment_status_cd) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'claim_payment' AS table_name, 'payment_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(payment_type_cd) AS nulls, count(DISTINCT payment_type_cd) AS distinct_values FROM claim_payment
UNION ALL
SELECT 'call_types' AS table_name, 'call_type_sk' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(call_type_sk) AS nulls, count(DISTINCT call_type_sk) AS distinct_values FROM call_types
UNION ALL
SELECT 'call_types' AS table_name, 'call_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(call_type_cd) AS nulls, count(DISTINCT call_type_cd) AS distinct_values FROM call_types
UNION ALL
SELECT 'call_types' AS table_name, 'call_type_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(call_type_name) AS nulls, count(DISTINCT call_type_name) AS distinct_values FROM call_types
UNION ALL
SELECT 'call_types' AS table_name, 'call_category_cd' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(call_category_cd) AS nulls, count(DISTINCT call_category_cd) AS distinct_values FROM call_types
UNION ALL
SELECT 'call_types' AS table_name, 'active_ind' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(active_ind) AS nulls, count(DISTINCT active_ind) AS distinct_values FROM call_types
UNION ALL
SELECT 'agents' AS table_name, 'agent_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(agent_sk) AS nulls, count(DISTINCT agent_sk) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(agent_id) AS nulls, count(DISTINCT agent_id) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'agent_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(agent_name) AS nulls, count(DISTINCT agent_name) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'team_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(team_name) AS nulls, count(DISTINCT team_name) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'manager_name' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(manager_name) AS nulls, count(DISTINCT manager_name) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'agent_status_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(agent_status_cd) AS nulls, count(DISTINCT agent_status_cd) AS distinct_values FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'region_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(region_cd) AS nulls, count(DISTINCT region_cd) AS distinct_values FROM agents
UNION ALL
SELECT 'route_call_details' AS table_name, 'route_call_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(route_call_sk) AS nulls, count(DISTINCT route_call_sk) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'contact_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(contact_id) AS nulls, count(DISTINCT contact_id) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'customer_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(customer_sk) AS nulls, count(DISTINCT customer_sk) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'call_type_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(call_type_sk) AS nulls, count(DISTINCT call_type_sk) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'routing_queue_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(routing_queue_cd) AS nulls, count(DISTINCT routing_queue_cd) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'routing_profile_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(routing_profile_cd) AS nulls, count(DISTINCT routing_profile_cd) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'channel_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(channel_cd) AS nulls, count(DISTINCT channel_cd) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'call_start_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(call_start_dtm) AS nulls, count(DISTINCT call_start_dtm) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'call_end_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(call_end_dtm) AS nulls, count(DISTINCT call_end_dtm) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'total_duration_sec' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(total_duration_sec) AS nulls, count(DISTINCT total_duration_sec) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'route_call_details' AS table_name, 'transfer_ind' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(transfer_ind) AS nulls, count(DISTINCT transfer_ind) AS distinct_values FROM route_call_details
UNION ALL
SELECT 'terminate_calls' AS table_name, 'termination_call_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(termination_call_sk) AS nulls, count(DISTINCT termination_call_sk) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'route_call_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(route_call_sk) AS nulls, count(DISTINCT route_call_sk) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'contact_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(contact_id) AS nulls, count(DISTINCT contact_id) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'termination_reason_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(termination_reason_cd) AS nulls, count(DISTINCT termination_reason_cd) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'disconnect_party_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(disconnect_party_cd) AS nulls, count(DISTINCT disconnect_party_cd) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'call_outcome_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(call_outcome_cd) AS nulls, count(DISTINCT call_outcome_cd) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'terminate_calls' AS table_name, 'termination_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(termination_dtm) AS nulls, count(DISTINCT termination_dtm) AS distinct_values FROM terminate_calls
UNION ALL
SELECT 'agent_event_details' AS table_name, 'agent_event_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(agent_event_sk) AS nulls, count(DISTINCT agent_event_sk) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'contact_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(contact_id) AS nulls, count(DISTINCT contact_id) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'agent_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(agent_sk) AS nulls, count(DISTINCT agent_sk) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'route_call_sk' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(*) - count(route_call_sk) AS nulls, count(DISTINCT route_call_sk) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'event_type_cd' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(event_type_cd) AS nulls, count(DISTINCT event_type_cd) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'event_start_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(event_start_dtm) AS nulls, count(DISTINCT event_start_dtm) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'event_end_dtm' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count(*) - count(event_end_dtm) AS nulls, count(DISTINCT event_end_dtm) AS distinct_values FROM agent_event_details
UNION ALL
SELECT 'agent_event_details' AS table_name, 'event_duration_sec' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(event_duration_sec) AS nulls, count(DISTINCT event_duration_sec) AS distinct_values FROM agent_event_details
