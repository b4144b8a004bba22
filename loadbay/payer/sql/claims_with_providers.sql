-- Every claim with its provider's current record, if there is one.
-- Both sides are stored tables, so adaptive execution splits a busy provider's partition.
SELECT c.claim_num,
       c.provider_num,
       c.service_date,
       c.billed,
       p.legal_name,
       p.state_code,
       p.provider_num IS NOT NULL AS is_registered
FROM typed_claims c
LEFT JOIN current_providers p ON p.provider_num = c.provider_num
