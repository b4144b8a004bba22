-- The registry's three specialty columns as one row per provider and specialty.
SELECT provider_num, specialty_code, min(slot) + 1 AS best_slot, count(*) AS mention_count
FROM registry
LATERAL VIEW posexplode(array(specialty_1, specialty_2, specialty_3)) AS slot, specialty_code
WHERE provider_num RLIKE r'^[0-9]{10}\z' AND specialty_code IS NOT NULL
GROUP BY provider_num, specialty_code
