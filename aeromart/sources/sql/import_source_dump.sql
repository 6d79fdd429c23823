WITH declared AS (
    SELECT table_name AS source_table, ordinal_position AS position, column_name, data_type,
           numeric_precision - numeric_scale AS whole_digits, numeric_scale AS places,
           count(*) OVER (PARTITION BY table_name) AS width
    FROM information_schema.columns
    WHERE table_name IN ('flight', 'booking', 'weatherdata')
),
line AS (
    SELECT *, string_split(line_text, chr(9)) AS fields FROM dump_line
),
field AS (
    SELECT line_id, position, column_name, fields[position] AS text, CASE
        WHEN text = '\N' THEN column_name IN ('seat', 'passenger_id', 'weather')
        WHEN data_type = 'VARCHAR' THEN true
        WHEN data_type = 'BIGINT' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN data_type = 'INTEGER' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN data_type = 'DATE' THEN text >= '0001' AND strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
        WHEN data_type = 'TIMESTAMP'
            THEN text >= '0001' AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
        ELSE regexp_full_match(text, '-?0*[0-9]{1,' || whole_digits || '}(\.[0-9]{1,' || places || '})?')
    END AS good
    FROM line JOIN declared USING (source_table)
    WHERE len(fields) = width
),
verdict AS (
    SELECT line_id, arg_min(column_name, position) FILTER (good IS NOT TRUE) AS bad_column
    FROM field GROUP BY line_id
),
judged AS (
    SELECT line.*, bad_column, CASE
        WHEN source_table NOT IN ('flight', 'booking', 'weatherdata') THEN 'unknown_table'
        WHEN verdict.line_id IS NULL THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS outcome, if(outcome = 'ok', source_table, NULL) AS imported
    FROM line LEFT JOIN verdict ON line.line_id = verdict.line_id
)
SELECT line_id, source_table, outcome, bad_column,
       (CASE imported WHEN 'flight' THEN fields[1] WHEN 'booking' THEN fields[1] WHEN 'weatherdata' THEN fields[3] END)
           ::BIGINT AS record_id,
       (CASE imported WHEN 'flight' THEN fields[5] WHEN 'weatherdata' THEN fields[1] END)::DATE AS business_date,
       (CASE imported WHEN 'booking' THEN fields[5] WHEN 'weatherdata' THEN fields[4] END)::DECIMAL(10, 2) AS amount
FROM judged
