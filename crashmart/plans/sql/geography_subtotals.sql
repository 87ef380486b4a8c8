WITH levels AS (
    SELECT [state, sa4_name_2021, national_lga_name_2021][:unnest([0, 1, 2, 3])] AS path, number_fatalities
        FROM $clean_crashes
), totals AS (
    SELECT path, count(*) AS crashes, ifnull(sum(number_fatalities), 0)::BIGINT AS deaths FROM levels GROUP BY ALL
)
SELECT len(t.path)::INTEGER AS depth, t.path[1] AS state, t.path[2] AS sa4_name, t.path[3] AS lga_name,
       t.crashes, t.deaths, IF(len(t.path) > 0, t.deaths / nullif(parent.deaths, 0), NULL) AS parent_share
FROM totals t JOIN totals parent ON parent.path IS NOT DISTINCT FROM t.path[:len(t.path) - 1]
