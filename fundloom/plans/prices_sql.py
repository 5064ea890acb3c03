"""DuckDB reference queries for cross-checking the price jobs."""

_TYPED_LINES = r"""
typed AS (
    SELECT line_id, line[1:6] AS sa1_code, line[7:10] AS sa2_code,
           CASE WHEN regexp_full_match(line[11:18], '\d{8}') AND line[11:14] <> '0000'
                THEN try_strptime(line[11:18], '%Y%m%d')::DATE END AS price_day,
           try_cast(line[19:21] || '.' || line[22:30] AS DECIMAL(12, 9)) AS unit_value,
           rtrim(line[31:81], ' ') AS fund_name, line[82:87] AS fund_code,
           CASE WHEN length(line) IS DISTINCT FROM 87 THEN 'bad_length'
                WHEN price_day IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(line[19:30], '\d+') THEN 'bad_value'
                WHEN NOT regexp_full_match(line[82:87], '\d+') THEN 'bad_fund' END AS fault
    FROM unit_value_lines
),
sound AS (SELECT * FROM typed WHERE fault IS NULL)"""

# Handles only date formats without a time component, which are the ones the id files use.
_USABLE_IDS = r"""
dated_ids AS (
    SELECT unit_vlu_sa1_cde AS sa1_code, unit_vlu_sa2_cde AS sa2_code, unit_vlu_id,
           try_strptime(trim(unit_vlu_perf_dte), ['%Y-%m-%d', '%m/%d/%y', '%m/%d/%Y', '%Y%m%d'])
               ::DATE AS price_day
    FROM unit_value_lookup
    WHERE trim(unit_vlu_perf_dte) NOT LIKE '1900%' AND regexp_full_match(unit_vlu_id, '\d{1,18}')
),
ids AS (
    SELECT sa1_code, sa2_code, price_day, max(unit_vlu_id::BIGINT) AS unit_value_id,
           count(DISTINCT unit_vlu_id::BIGINT) AS id_count
    FROM dated_ids
    WHERE sa1_code IS NOT NULL AND sa2_code IS NOT NULL AND price_day IS NOT NULL
    GROUP BY sa1_code, sa2_code, price_day
)"""

_SERIES_PRICES = """
prices AS (
    SELECT sa1_code, sa2_code, price_day, arg_max(unit_value, line_id) AS unit_value
    FROM sound WHERE unit_value > 0 GROUP BY sa1_code, sa2_code, price_day
)"""

LOADED_PRICE_LINES_SQL = f"""
WITH {_TYPED_LINES}, {_USABLE_IDS}
SELECT line_id, CASE WHEN unit_value_id IS NULL THEN 'no_id' ELSE 'loaded' END AS status,
       sa1_code, sa2_code, price_day, unit_value, fund_name, fund_code, unit_value_id
FROM sound LEFT JOIN ids USING (sa1_code, sa2_code, price_day)
UNION ALL
SELECT line_id, fault, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM typed WHERE fault IS NOT NULL
"""

CURRENT_PRICES_SQL = f"""
WITH {_TYPED_LINES}
SELECT sa1_code, sa2_code, price_day, max(sound.line_id) AS line_id,
       arg_max(sound.unit_value, sound.line_id) AS unit_value,
       arg_max(sound.fund_code, sound.line_id) AS fund_code,
       arg_min(sound.unit_value, sound.line_id) AS first_value,
       count(DISTINCT sound.unit_value) > 1 AS restated
FROM sound GROUP BY sa1_code, sa2_code, price_day
"""

PRICE_ID_FINDINGS_SQL = f"""
WITH {_TYPED_LINES}, {_USABLE_IDS},
priced AS (
    SELECT sa1_code, sa2_code, price_day, count(*) AS line_count
    FROM sound GROUP BY sa1_code, sa2_code, price_day
)
SELECT sa1_code, sa2_code, price_day,
       CASE WHEN id_count IS NULL THEN 'no_id' WHEN line_count IS NULL THEN 'no_price'
            ELSE 'many_ids' END AS finding,
       coalesce(line_count, 0) AS price_lines, coalesce(id_count, 0) AS ids
FROM priced FULL JOIN ids USING (sa1_code, sa2_code, price_day)
WHERE line_count IS NULL OR id_count IS DISTINCT FROM 1
"""

DAILY_RETURNS_SQL = f"""
WITH {_TYPED_LINES}, {_SERIES_PRICES}
SELECT sa1_code, sa2_code, price_day, unit_value, lag(price_day) OVER so_far AS previous_day,
       unit_value::DOUBLE / (lag(unit_value) OVER so_far)::DOUBLE - 1 AS change,
       unit_value::DOUBLE / (max(unit_value) OVER so_far)::DOUBLE - 1 AS drawdown,
       coalesce(5 * abs(unit_value - lag(unit_value) OVER so_far) > lag(unit_value) OVER so_far,
                false) AS suspect
FROM prices
WINDOW so_far AS (PARTITION BY sa1_code, sa2_code ORDER BY price_day)
"""

WEEKDAY_PRICES_SQL = f"""
WITH {_TYPED_LINES}, {_SERIES_PRICES},
calendar AS (
    SELECT sa1_code, sa2_code,
           unnest(generate_series(min(price_day), max(price_day), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM prices GROUP BY sa1_code, sa2_code
)
SELECT c.sa1_code, c.sa2_code, c.calendar_day, p.price_day, p.unit_value,
       (c.calendar_day - p.price_day)::INTEGER AS stale_days
FROM calendar c ASOF JOIN prices p
  ON c.sa1_code = p.sa1_code AND c.sa2_code = p.sa2_code AND c.calendar_day >= p.price_day
WHERE isodow(c.calendar_day) <= 5
"""
