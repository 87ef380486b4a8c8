SELECT year, month, state, count(*) FILTER (NOT is_after) AS crashes_before,
       count(*) FILTER (is_after) AS crashes_after,
       ifnull(sum(number_fatalities) FILTER (NOT is_after), 0)::BIGINT AS deaths_before,
       ifnull(sum(number_fatalities) FILTER (is_after), 0)::BIGINT AS deaths_after,
       deaths_after - deaths_before AS deaths_change
FROM (SELECT *, false AS is_after FROM $latest_crashes UNION ALL BY NAME SELECT *, true AS is_after
    FROM $upsert_crash_revisions)
GROUP BY year, month, state
HAVING crashes_before <> crashes_after OR deaths_change <> 0
