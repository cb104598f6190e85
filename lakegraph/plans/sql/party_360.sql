-- Per party business key: versions and distinct policies, claims, requests and calls across its keys.
WITH k AS (SELECT DISTINCT party_bk, party_sk FROM party WHERE party_bk IS NOT NULL),
bks AS (SELECT DISTINCT party_bk FROM k),
v AS (SELECT party_bk, count(*) AS n FROM k WHERE party_sk IS NOT NULL GROUP BY 1),
pol AS (SELECT k.party_bk, count(DISTINCT p.policy_sk) AS n FROM policies p JOIN k ON p.party_sk = k.party_sk WHERE p.policy_sk IS NOT NULL GROUP BY 1),
cl AS (SELECT k.party_bk, count(DISTINCT c.claim_sk) AS n FROM fact_claim c JOIN k ON c.party_sk = k.party_sk WHERE c.claim_sk IS NOT NULL GROUP BY 1),
sr AS (SELECT k.party_bk, count(DISTINCT s.service_request_sk) AS n FROM service_request s JOIN k ON s.party_sk = k.party_sk WHERE s.service_request_sk IS NOT NULL GROUP BY 1),
ca AS (SELECT k.party_bk, count(DISTINCT r.route_call_sk) AS n FROM route_call_details r JOIN k ON r.customer_sk = k.party_sk WHERE r.route_call_sk IS NOT NULL GROUP BY 1)
SELECT b.party_bk, CAST(coalesce(v.n, 0) AS INTEGER) AS versions, coalesce(pol.n, 0) AS policies, coalesce(cl.n, 0) AS claims,
       coalesce(sr.n, 0) AS service_requests, coalesce(ca.n, 0) AS calls
FROM bks b LEFT JOIN v USING (party_bk) LEFT JOIN pol USING (party_bk) LEFT JOIN cl USING (party_bk)
LEFT JOIN sr USING (party_bk) LEFT JOIN ca USING (party_bk)
