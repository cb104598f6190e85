-- Agent-event edges from the whole table at once: calls and agents that exist.
SELECT DISTINCT 'HAS_AGENT_EVENT' AS rel_type, CAST(route_call_sk AS VARCHAR) AS src_id, CAST(agent_event_sk AS VARCHAR) AS dst_id
FROM agent_event_details
WHERE agent_event_sk IS NOT NULL AND route_call_sk IN (SELECT route_call_sk FROM route_call_details WHERE route_call_sk IS NOT NULL)
UNION
SELECT DISTINCT 'PERFORMS', CAST(agent_sk AS VARCHAR), CAST(agent_event_sk AS VARCHAR)
FROM agent_event_details
WHERE agent_event_sk IS NOT NULL AND agent_sk IN (SELECT agent_sk FROM agents WHERE agent_sk IS NOT NULL)
