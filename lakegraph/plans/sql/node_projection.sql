-- Routed calls as RouteCallDetail node rows; timestamps as ISO text with a fraction only when non-zero.
SELECT 'RouteCallDetail' AS label, CAST(route_call_sk AS VARCHAR) AS id, route_call_sk, contact_id, customer_sk,
       call_type_sk, routing_queue_cd, routing_profile_cd, channel_cd,
       CASE WHEN strftime(call_start_dtm, '%f') = '000000' THEN strftime(call_start_dtm, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(call_start_dtm, '%Y-%m-%dT%H:%M:%S.%f') END AS call_start_dtm,
       CASE WHEN strftime(call_end_dtm, '%f') = '000000' THEN strftime(call_end_dtm, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(call_end_dtm, '%Y-%m-%dT%H:%M:%S.%f') END AS call_end_dtm,
       total_duration_sec, transfer_ind
FROM route_call_details WHERE route_call_sk IS NOT NULL
