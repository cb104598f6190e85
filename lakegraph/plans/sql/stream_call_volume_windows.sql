-- Distinct calls per routing queue and hourly window of the call start.
SELECT date_trunc('hour', call_start_dtm) AS window_start, date_trunc('hour', call_start_dtm) + INTERVAL 1 HOUR AS window_end,
       routing_queue_cd, count(DISTINCT route_call_sk) AS calls
FROM route_call_details WHERE call_start_dtm IS NOT NULL AND route_call_sk IS NOT NULL
GROUP BY 1, 2, 3
