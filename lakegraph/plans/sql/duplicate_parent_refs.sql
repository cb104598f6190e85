-- Calls referenced by more than one keyed termination row.
SELECT route_call_sk, count(*) AS child_rows, count(DISTINCT termination_call_sk) AS terminations
FROM terminate_calls
WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL
GROUP BY route_call_sk HAVING count(*) > 1
