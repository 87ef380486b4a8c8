SELECT * EXCLUDE (revised_at, withdrawn, version_no, valid_to) FROM $crash_versions WHERE valid_to IS NULL
       AND NOT withdrawn
