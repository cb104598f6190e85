-- Calls matched to terminations of the same call within a day of its start.
SELECT DISTINCT c.route_call_sk, t.termination_call_sk, c.call_start_dtm, t.termination_dtm,
       CAST(floor((epoch_us(t.termination_dtm) - epoch_us(c.call_start_dtm)) / 1000000) AS BIGINT) AS seconds_to_termination
FROM route_call_details c JOIN terminate_calls t ON c.route_call_sk = t.route_call_sk
WHERE c.route_call_sk IS NOT NULL AND t.termination_dtm >= c.call_start_dtm AND t.termination_dtm <= c.call_start_dtm + INTERVAL 1 DAY
