WITH crashes AS $clean_crashes,
versions AS (SELECT crash_id, count(*) AS version_count FROM (SELECT DISTINCT * EXCLUDE (src_row) FROM crashes)
    GROUP BY ALL)
SELECT crash_id, count(*) AS record_count, version_count, min(c.src_row) AS first_src_row,
       max(c.src_row) AS last_src_row,
       coalesce(sum(c.number_fatalities) FILTER (c.src_row < l.src_row), 0)::BIGINT AS surplus_deaths
FROM crashes c JOIN versions USING (crash_id) JOIN $latest_crashes l USING (crash_id)
GROUP BY crash_id, version_count
HAVING count(*) > 1
