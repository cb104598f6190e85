-- (Agent)-[PERFORMS]->(AgentEventDetail): first fifty by agent id then event id (binary text order).
WITH e AS (
  SELECT DISTINCT CAST(agent_sk AS VARCHAR) AS src_id, CAST(agent_event_sk AS VARCHAR) AS dst_id
  FROM agent_event_details
  WHERE agent_sk IS NOT NULL AND agent_event_sk IS NOT NULL AND agent_sk IN (SELECT agent_sk FROM agents)
), top AS (SELECT * FROM e ORDER BY src_id, dst_id LIMIT 50)
SELECT t.src_id, a.agent_name, t.dst_id, ev.event_type_cd
FROM top t
LEFT JOIN (SELECT CAST(agent_sk AS VARCHAR) AS src_id, min(agent_name) AS agent_name FROM agents GROUP BY 1) a USING (src_id)
LEFT JOIN (SELECT CAST(agent_event_sk AS VARCHAR) AS dst_id, min(event_type_cd) AS event_type_cd
           FROM agent_event_details GROUP BY 1) ev USING (dst_id)
