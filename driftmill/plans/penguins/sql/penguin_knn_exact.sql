-- Brute force: every unlabelled bird is compared with every labelled one.
WITH birds AS (
    SELECT * FROM {{penguin_standardize}} JOIN penguin_raw USING (penguin_id)
), nearest AS (
    SELECT q.penguin_id, t.penguin_id AS neighbour, t.species, row_number() OVER (
        PARTITION BY q.penguin_id
        ORDER BY round(pow(q.bill_length_z - t.bill_length_z, 2)
            + pow(q.bill_depth_z - t.bill_depth_z, 2)
            + pow(q.flipper_length_z - t.flipper_length_z, 2)
            + pow(q.body_mass_z - t.body_mass_z, 2), 9), t.penguin_id) AS place
    FROM birds AS q JOIN birds AS t ON t.is_training AND NOT q.is_training
    QUALIFY place <= 5
)
SELECT penguin_id, list(neighbour ORDER BY place) AS neighbours,
    first(species ORDER BY votes DESC, species) AS predicted, max(votes) / count(*) AS confidence
FROM (SELECT *, count(*) OVER (PARTITION BY penguin_id, species) AS votes FROM nearest)
GROUP BY penguin_id
