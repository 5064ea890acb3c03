"""DuckDB reference query for cross-checking landing file selection."""

SELECTED_FILES_SQL = """
WITH named AS (
    SELECT *, nullif(regexp_extract(file_name, '^[a-zA-Z]*_([0-9]{8})', 1), '') AS batch_date
    FROM landing_files
)
SELECT file_id, file_name, batch_date,
       batch_date IS NOT NULL
           AND row_number() OVER (PARTITION BY batch_date ORDER BY file_name, file_id DESC) = 1
           AS picked,
       count(batch_date) OVER (PARTITION BY batch_date) AS candidates,
       CASE WHEN file_content IS NOT NULL
            THEN nullif(min(file_id) OVER (PARTITION BY file_content), file_id) END AS copy_of
FROM named
"""
