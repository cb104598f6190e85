-- Once all input has arrived, bronze equals the agent events as a multiset of rows.
SELECT agent_event_sk, contact_id, agent_sk, route_call_sk, event_type_cd, event_start_dtm, event_end_dtm, event_duration_sec
FROM agent_event_details
