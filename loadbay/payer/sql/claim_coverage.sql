-- Whether each claim's member was covered on the day of service.
SELECT c.claim_num,
       c.member_id,
       c.service_date,
       CASE WHEN d.member_id IS NULL THEN 'no_spans'
            WHEN d.span_start IS NULL THEN 'outside'
            ELSE 'covered' END AS coverage,
       d.span_start
FROM typed_claims c
LEFT JOIN covered_days d ON d.member_id = c.member_id AND d.service_date = c.service_date
