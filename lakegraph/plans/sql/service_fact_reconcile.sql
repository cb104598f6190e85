-- Service-request facts against the requests they count, with the issues of each request.
WITH request AS (
  SELECT service_request_sk, list(party_sk) FILTER (party_sk IS NOT NULL) AS parties,
    list(policy_sk) FILTER (policy_sk IS NOT NULL) AS policies, list(resolution_hrs) FILTER (resolution_hrs IS NOT NULL) AS hours
  FROM service_request WHERE service_request_sk IS NOT NULL GROUP BY 1
), fact AS (
  SELECT service_request_sk, count(*) AS facts, sum(c) AS counted
  FROM (SELECT service_request_sk, service_fact_sk, max(request_count) AS c FROM fact_service_request
        WHERE service_request_sk IS NOT NULL AND service_fact_sk IS NOT NULL GROUP BY ALL) GROUP BY 1
), other AS (
  SELECT f.service_request_sk, bool_or(NOT list_contains(parties, party_sk)) AS party,
    bool_or(NOT list_contains(policies, policy_sk)) AS policy, bool_or(NOT list_contains(hours, resolution_hrs)) AS hours
  FROM fact_service_request f JOIN request r USING (service_request_sk) GROUP BY 1
), keys AS (
  SELECT service_request_sk FROM request
  UNION SELECT service_request_sk FROM fact_service_request WHERE service_request_sk IS NOT NULL
)
SELECT k.service_request_sk, coalesce(facts, 0) AS facts, coalesce(counted, 0)::BIGINT AS counted,
  list_filter([CASE WHEN r.service_request_sk IS NULL THEN 'unknown_request' END,
               CASE WHEN facts IS NULL THEN 'no_fact' END, CASE WHEN counted <> 1 THEN 'count' END,
               CASE WHEN party THEN 'party' END, CASE WHEN policy THEN 'policy' END,
               CASE WHEN o.hours THEN 'hours' END], lambda x: x IS NOT NULL) AS issues
FROM keys k LEFT JOIN request r USING (service_request_sk) LEFT JOIN fact f USING (service_request_sk)
LEFT JOIN other o USING (service_request_sk)
