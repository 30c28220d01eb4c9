WITH kept AS (
    SELECT coalesce(list_sort(list_distinct(list(island)))[2:], []) AS islands,
        coalesce(list_sort(list_distinct(list(sex)))[2:], []) AS sexes
    FROM penguin_raw
), birds AS (
    SELECT *, (SELECT islands FROM kept) AS islands, (SELECT sexes FROM kept) AS sexes
    FROM penguin_raw
)
SELECT penguin_id,
    ['island_' || x FOR x IN islands] || ['sex_' || x FOR x IN sexes] AS indicator_names,
    [coalesce(x = island, false)::INT FOR x IN islands]
        || [coalesce(x = sex, false)::INT FOR x IN sexes] AS indicators
FROM birds
