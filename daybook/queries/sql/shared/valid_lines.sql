WITH split AS (
    SELECT line_no, file_name, [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM event_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){7}')
)
SELECT try_cast(fields[1] AS BIGINT) AS id, try_cast(fields[2] AS BIGINT) AS user_id, fields[3] AS event_type,
       fields[4] AS page, try_cast(fields[5] AS BIGINT) AS duration_ms, fields[6] AS device,
       try_strptime(fields[7], '%Y-%m-%dT%H:%M:%S') AS created_at, file_name, line_no
FROM split
WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
  AND regexp_full_match(coalesce(fields[2], '0'), '[0-9]{1,18}')
  AND regexp_full_match(coalesce(fields[5], '0'), '[0-9]{1,18}')
  AND event_type IS NOT NULL
  AND strftime(created_at, '%Y-%m-%dT%H:%M:%S') = fields[7] AND year(created_at) > 0
