SELECT ste_name21 AS state_full_name, state, total_deaths_2023, total_population, death_rate_per_100k_2023,
       count(*) AS feature_count, sum(point_count)::BIGINT AS point_count,
       coalesce(list(geometry ORDER BY geometry) FILTER (geometry IS NOT NULL), []) AS geometries
FROM $read_state_boundaries
LEFT JOIN $state_names n ON n.state_full_name = ste_name21
LEFT JOIN $report_state_rate USING (state)
WHERE ste_name21 IS NOT NULL
GROUP BY ALL
