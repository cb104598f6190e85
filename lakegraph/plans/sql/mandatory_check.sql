-- Routed-call rows with a null mandatory field, naming the null fields in order.
SELECT route_call_sk, contact_id, nulls AS null_columns FROM (
  SELECT route_call_sk, contact_id,
         list_filter([CASE WHEN route_call_sk IS NULL THEN 'route_call_sk' END,
                      CASE WHEN customer_sk IS NULL THEN 'customer_sk' END,
                      CASE WHEN call_type_sk IS NULL THEN 'call_type_sk' END,
                      CASE WHEN call_start_dtm IS NULL THEN 'call_start_dtm' END], lambda x: x IS NOT NULL) AS nulls
  FROM route_call_details) WHERE len(nulls) > 0
