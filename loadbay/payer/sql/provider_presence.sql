-- Whether each provider number is in the registry files, the database or both; one shuffle.
WITH sightings AS (
  SELECT provider_num, TRUE AS in_registry
  FROM registry
  WHERE provider_num RLIKE r'^[0-9]{10}\z'
  UNION ALL
  SELECT provider_num, FALSE
  FROM providers
  WHERE provider_num IS NOT NULL
)
SELECT provider_num,
       CASE WHEN bool_and(in_registry) THEN 'registry_only'
            WHEN bool_or(in_registry) THEN 'both'
            ELSE 'database_only' END AS found_in
FROM sightings
GROUP BY provider_num
