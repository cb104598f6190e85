-- Property names from column names: non-word runs to '_', outer '_' stripped, lower case.
SELECT c.table_name, c.column_name,
       lower(trim(regexp_replace(c.column_name, '[^0-9a-zA-Z_]+', '_', 'g'), '_')) AS property_name,
       CAST(c.ordinal_position AS INTEGER) AS position
FROM information_schema.columns c JOIN (VALUES ('party', 0), ('policies', 1), ('product', 2), ('coverage', 3), ('service_request', 4), ('fact_claim', 5), ('claim_payment', 6), ('call_types', 7), ('agents', 8), ('route_call_details', 9), ('terminate_calls', 10), ('agent_event_details', 11)) AS t(name, i) ON c.table_name = t.name
