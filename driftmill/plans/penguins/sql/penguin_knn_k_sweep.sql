-- Brute force: every test bird is compared with every training bird.
WITH cells AS (
    UNPIVOT (
        SELECT *, ('0x' || left(md5(penguin_id::VARCHAR), 8))::BIGINT % 100 < 80 AS trains
        FROM {{measured_birds}}
        WHERE species IS NOT NULL
    ) ON bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g INTO NAME feature VALUE x
), birds AS (
    SELECT penguin_id, species, trains, list(z ORDER BY feature) AS point
    FROM (
        SELECT *, (x - avg(x) FILTER (trains) OVER same)
            / coalesce(nullif(stddev_pop(x) FILTER (trains) OVER same, 0), 1) AS z
        FROM cells
        WINDOW same AS (PARTITION BY feature)
    )
    GROUP BY penguin_id, species, trains
), nearest AS (
    SELECT q.species AS actual, min_by(
        t.species, (round(pow(list_distance(q.point, t.point), 2), 9), t.penguin_id), 15) AS votes
    FROM birds AS q JOIN birds AS t ON t.trains AND NOT q.trains
    GROUP BY q.penguin_id, q.species
), predictions AS (
    SELECT k, actual, list_min([
        {'against': len([1 FOR vote IN votes[:k] IF vote <> candidate]), 'species': candidate}
        FOR candidate IN votes[:k]]).species AS predicted
    FROM (SELECT *, unnest([3, 5, 7, 10, 11, 15]) AS k FROM nearest)
), classes AS (
    SELECT k, count(*) FILTER (actual = predicted) / count(*) AS f1
    FROM (SELECT *, unnest([actual, predicted]) AS class FROM predictions)
    GROUP BY k, class
)
SELECT k, count(*) AS test_rows, count(*) FILTER (actual = predicted) AS correct,
    correct / test_rows AS accuracy,
    (SELECT avg(f1) FROM classes WHERE classes.k = predictions.k) AS f1_macro
FROM predictions
GROUP BY k
