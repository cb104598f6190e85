-- Overlapping [start, end) handling events of one human agent.
WITH ev AS (
  SELECT agent_event_sk, min(agent_sk) AS agent_sk, min(event_start_dtm) AS s, max(event_end_dtm) AS e
  FROM agent_event_details
  WHERE agent_event_sk IS NOT NULL AND agent_sk IS NOT NULL AND agent_sk <> 7000001
    AND upper(trim(event_type_cd)) = 'HANDLE' AND event_start_dtm IS NOT NULL AND event_end_dtm IS NOT NULL
  GROUP BY 1)
SELECT a.agent_sk, a.agent_event_sk AS event_a, b.agent_event_sk AS event_b,
       CAST(floor((epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1000000) AS BIGINT) AS overlap_sec
FROM ev a JOIN ev b ON a.agent_sk = b.agent_sk AND a.agent_event_sk < b.agent_event_sk
WHERE a.s < b.e AND b.s < a.e
