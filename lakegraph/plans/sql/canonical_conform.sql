-- Routed calls not conforming to the canonical Interaction model, with the failed fields.
SELECT route_call_sk, reasons FROM (
  SELECT route_call_sk,
         list_filter([CASE WHEN route_call_sk IS NULL THEN 'interaction_id' END,
                      CASE WHEN coalesce(upper(trim(channel_cd)) IN ('VOICE', 'CHAT', 'EMAIL', 'CALLBACK'), false) = false THEN 'channel' END,
                      CASE WHEN call_type_sk IS NULL OR call_type_sk NOT IN (SELECT call_type_sk FROM call_types WHERE call_type_sk IS NOT NULL) THEN 'intent_id' END,
                      CASE WHEN call_start_dtm IS NULL THEN 'started_at' END,
                      CASE WHEN coalesce(call_end_dtm < call_start_dtm, false) THEN 'ended_at' END], lambda x: x IS NOT NULL) AS reasons
  FROM route_call_details) WHERE len(reasons) > 0
