WITH split AS (
    SELECT doc_id, source AS host, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
passage AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split)
),
covered AS (
    SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM (SELECT *, place + 8 <= n_words AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM passage)
),
checked AS (
    SELECT doc_id, host, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1::DOUBLE * n_words OR n_dup_lines > 0.05::DOUBLE * n_words
               OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS any_failed
    FROM split LEFT JOIN (SELECT doc_id, count(*) FILTER (repeated) AS repeats FROM covered GROUP BY ALL) USING (doc_id)
),
host AS (
    SELECT host, count(*)::DOUBLE AS size, count(*) FILTER (any_failed)::DOUBLE AS failures
    FROM checked WHERE host IS NOT NULL GROUP BY host
),
-- The beta prior by the method of moments; uniform if the hosts can show no spread.
moments AS (
    SELECT sum(failures) / sum(size) AS mean,
           count(*) > 1 AND count(*) < sum(size) AND mean > 0 AND mean < 1 AS fitted,
           ((sum(failures * failures / size) - sum(size) * mean * mean) / (mean * (1 - mean)) - (count(*) - 1))
               / (sum(size) - sum(size * size) / sum(size) - (count(*) - 1)) AS correlation,
           1 / least(greatest(correlation, 1e-9), 1) - 1 AS strength
    FROM host
),
rated AS (
    SELECT host, (failures + (SELECT if(fitted, mean * strength, 1) FROM moments))
               / (size + (SELECT if(fitted, strength, 2) FROM moments)) AS host_failure_rate
    FROM host
)
SELECT doc_id, n_words, coalesce(word_chars, 0) AS word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host, host_failure_rate
FROM checked LEFT JOIN rated USING (host)
