-- Agent events passing row-level validation (keys present, known agent, end not before start).
SELECT agent_event_sk, contact_id, agent_sk, route_call_sk, event_type_cd, event_start_dtm, event_end_dtm, event_duration_sec
FROM agent_event_details
WHERE agent_event_sk IS NOT NULL AND agent_sk IS NOT NULL AND route_call_sk IS NOT NULL
  AND agent_sk IN (SELECT agent_sk FROM agents WHERE agent_sk IS NOT NULL)
  AND NOT coalesce(event_end_dtm < event_start_dtm, false)
