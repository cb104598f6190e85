-- Agent sessions: distinct rows ordered by start; a gap of 30 minutes or more starts a new session.
WITH d AS (SELECT DISTINCT * FROM agent_event_details WHERE agent_sk IS NOT NULL AND event_start_dtm IS NOT NULL),
t AS (SELECT DISTINCT agent_sk, event_start_dtm AS t FROM d),
g AS (SELECT agent_sk, t, CASE WHEN lag(t) OVER (PARTITION BY agent_sk ORDER BY t) IS NULL
                              OR t - lag(t) OVER (PARTITION BY agent_sk ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st FROM t),
s AS (SELECT agent_sk, t, sum(st) OVER (PARTITION BY agent_sk ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT s.agent_sk, min(d.event_start_dtm) AS session_start, max(d.event_start_dtm) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
FROM d JOIN s ON d.agent_sk = s.agent_sk AND d.event_start_dtm = s.t
GROUP BY s.agent_sk, s.sid
