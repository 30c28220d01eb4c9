SELECT species, count(*) AS row_count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS percentage
FROM {{measured_birds}}
WHERE species IS NOT NULL
GROUP BY species
