-- The claim extract typed strictly: exact yyyy-MM-dd real dates, plain decimal amounts.
WITH t AS (
  SELECT claim_sk, loss_dt AS r_loss, reported_dt AS r_rep, closed_dt AS r_clo,
         claimed_amt AS r_cla, approved_amt AS r_app, settlement_amt AS r_set,
         CASE WHEN regexp_full_match(loss_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(loss_dt, '%Y-%m-%d') AS DATE) END AS loss_dt,
         CASE WHEN regexp_full_match(reported_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(reported_dt, '%Y-%m-%d') AS DATE) END AS reported_dt,
         CASE WHEN regexp_full_match(closed_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(closed_dt, '%Y-%m-%d') AS DATE) END AS closed_dt,
         CASE WHEN regexp_full_match(claimed_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(claimed_amt AS DECIMAL(18,2)) END AS claimed_amt,
         CASE WHEN regexp_full_match(approved_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(approved_amt AS DECIMAL(18,2)) END AS approved_amt,
         CASE WHEN regexp_full_match(settlement_amt, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(settlement_amt AS DECIMAL(18,2)) END AS settlement_amt
  FROM fact_claim
)
SELECT claim_sk, loss_dt, reported_dt, closed_dt, claimed_amt, approved_amt, settlement_amt,
       list_filter([CASE WHEN r_loss IS NOT NULL AND loss_dt IS NULL THEN 'loss_dt' END,
                    CASE WHEN r_rep IS NOT NULL AND reported_dt IS NULL THEN 'reported_dt' END,
                    CASE WHEN r_clo IS NOT NULL AND closed_dt IS NULL THEN 'closed_dt' END,
                    CASE WHEN r_cla IS NOT NULL AND claimed_amt IS NULL THEN 'claimed_amt' END,
                    CASE WHEN r_app IS NOT NULL AND approved_amt IS NULL THEN 'approved_amt' END,
                    CASE WHEN r_set IS NOT NULL AND settlement_amt IS NULL THEN 'settlement_amt' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM t
