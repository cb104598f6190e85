-- Normalised emails used by at least two party business keys.
WITH e AS (SELECT DISTINCT lower(trim(email_address)) AS email, party_bk FROM party
           WHERE contains(lower(trim(email_address)), '@') AND party_bk IS NOT NULL)
SELECT email, list_sort(array_agg(party_bk)) AS party_bks, CAST(count(*) AS INTEGER) AS parties
FROM e GROUP BY email HAVING count(*) >= 2
