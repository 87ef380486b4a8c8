-- The starting row of each crash and its accepted revisions.
WITH raw AS (SELECT DISTINCT revision_id AS src_row, * EXCLUDE (revision_id, crash_id, revised_at, withdrawn)
    FROM crash_revisions),
accepted AS (
    SELECT DISTINCT crash_id, revision_id, revised_at, withdrawn, v.* EXCLUDE (src_row)
    FROM crash_revisions LEFT JOIN $cleaned_values v ON v.src_row = IF(withdrawn, NULL, revision_id)
    WHERE withdrawn OR (v.speed_limit IS NOT NULL AND v.time_of_day IS NOT NULL)
)
SELECT *, (row_number() OVER in_time)::INTEGER AS version_no, lead(revised_at) OVER in_time AS valid_to
FROM (FROM accepted UNION ALL BY NAME SELECT * EXCLUDE (src_row), false AS withdrawn FROM $latest_crashes)
WINDOW in_time AS (PARTITION BY crash_id ORDER BY revised_at NULLS FIRST, revision_id)
