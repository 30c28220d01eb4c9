SELECT penguin_id, species, island, bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g,
    coalesce(sex, 'Unknown') AS sex,
    coalesce(study_year, trunc(median(study_year::DOUBLE) OVER ())::INT) AS study_year,
    (dense_rank() OVER (ORDER BY species) - 1)::INT AS species_encoded
FROM {{measured_birds}}
WHERE species IS NOT NULL
