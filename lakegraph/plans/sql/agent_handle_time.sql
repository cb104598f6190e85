-- Per agent: events, calls, total and average handle seconds.
WITH ev AS (
  SELECT agent_event_sk, min(agent_sk) AS agent_sk, min(route_call_sk) AS route_call_sk, max(event_duration_sec) AS dur,
         bool_or(upper(trim(event_type_cd)) = 'HANDLE') AS handle
  FROM agent_event_details WHERE agent_event_sk IS NOT NULL GROUP BY 1
), per AS (
  SELECT agent_sk, count(*) AS events, count(DISTINCT route_call_sk) AS calls,
         coalesce(sum(dur) FILTER (WHERE handle), 0) AS handle_sec, count(dur) FILTER (WHERE handle) AS handled
  FROM ev GROUP BY 1)
SELECT a.agent_sk, a.agent_name, coalesce(per.events, 0) AS events, coalesce(per.calls, 0) AS calls,
       CAST(coalesce(per.handle_sec, 0) AS BIGINT) AS handle_sec,
       CASE WHEN per.handled > 0 THEN per.handle_sec / per.handled END AS avg_handle_sec
FROM agents a LEFT JOIN per USING (agent_sk)
