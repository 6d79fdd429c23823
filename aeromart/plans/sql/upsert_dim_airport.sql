SELECT revised.*,
       CASE WHEN stored.airport_id IS NULL THEN 'inserted'
            WHEN revised IS NOT DISTINCT FROM stored THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM revised_airport revised LEFT JOIN described_airport stored ON revised.airport_id = stored.airport_id
