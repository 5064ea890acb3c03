"""DuckDB reference queries for cross-checking the manager jobs."""

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_THREE_FIELDS = f"^{_FIELD},{_FIELD},{_FIELD}$"

_DELIVERIES = f"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '{_THREE_FIELDS}') THEN
               [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                FOR raw IN [regexp_extract(line, '{_THREE_FIELDS}', 1),
                            regexp_extract(line, '{_THREE_FIELDS}', 2),
                            regexp_extract(line, '{_THREE_FIELDS}', 3)]] END AS parts,
           line_id = min(line_id) OVER delivery AS is_first,
           line_id = max(line_id) OVER delivery AS is_last
    FROM manager_lines
    WINDOW delivery AS (PARTITION BY file_name, delivered_on)
),
framed AS (
    SELECT *, coalesce(is_first AND line = 'OPNCd,PrsnNm,PrtfMgrIdCd', false) AS is_header,
           coalesce(is_last AND parts[2] = file_name, false) AS is_trailer,
           coalesce(parts[1] <> '', false) AND NOT is_header AND NOT is_trailer AS is_entry
    FROM parsed
),
counted AS (
    SELECT file_name, delivered_on, count(*) AS lines, count(*) FILTER (is_entry) AS entries,
           bool_or(is_header) AS has_header, bool_or(is_trailer) AS has_trailer,
           max(try_cast(parts[3] AS BIGINT))
               FILTER (is_trailer AND regexp_full_match(parts[3], '[0-9]{{1,9}}')) AS stated_count
    FROM framed GROUP BY file_name, delivered_on
),
deliveries AS (
    SELECT file_name, delivered_on, lines, entries, stated_count,
           lines - 1 - stated_count AS difference,
           CASE WHEN NOT has_trailer THEN 'no_trailer' WHEN NOT has_header THEN 'no_header'
                WHEN stated_count IS NULL THEN 'bad_count' WHEN difference <> 0 THEN 'mismatch'
                ELSE 'balanced' END AS status
    FROM counted
)"""

_ROSTERS = """
balanced AS (
    SELECT file_name, delivered_on,
           lead(delivered_on) OVER (PARTITION BY file_name ORDER BY delivered_on) AS next_on
    FROM deliveries WHERE status = 'balanced'
),
listed AS (
    SELECT file_name, delivered_on, next_on, line_id, parts[1] AS manager_code,
           nullif(parts[2], '') AS manager_name, nullif(parts[3], '') AS manager_id
    FROM framed JOIN balanced USING (file_name, delivered_on) WHERE is_entry
),
rosters AS (
    SELECT * FROM listed
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, delivered_on, manager_code)
)"""

DELIVERY_CHECKS_SQL = f"WITH {_DELIVERIES} SELECT * FROM deliveries"

CURRENT_MANAGERS_SQL = f"""
WITH {_DELIVERIES}, {_ROSTERS}
SELECT file_name, manager_code, manager_name, manager_id, delivered_on
FROM rosters WHERE next_on IS NULL
"""

ROSTER_CHANGES_SQL = f"""
WITH {_DELIVERIES}, {_ROSTERS}
SELECT coalesce(n.file_name, o.file_name) AS file_name,
       coalesce(n.delivered_on, o.next_on) AS delivered_on,
       coalesce(n.manager_code, o.manager_code) AS manager_code,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.manager_name AS old_name, o.manager_id AS old_id,
       n.manager_name AS new_name, n.manager_id AS new_id
FROM rosters n FULL JOIN (SELECT * FROM rosters WHERE next_on IS NOT NULL) o
  ON n.file_name = o.file_name AND n.manager_code = o.manager_code AND n.delivered_on = o.next_on
WHERE o.line_id IS NULL OR n.line_id IS NULL
   OR o.manager_name IS DISTINCT FROM n.manager_name OR o.manager_id IS DISTINCT FROM n.manager_id
"""
