-- Per fold file: lines, blanks, accepted, rejected, repeats and positives.
WITH fl AS (
    SELECT *, string_split(line, ',') AS raw,
           list_transform(string_split(line, ','), lambda v: CASE WHEN length(trim(v, ' ')) >= 2 AND starts_with(trim(v, ' '), '"') AND ends_with(trim(v, ' '), '"')
                                                        THEN substr(trim(v, ' '), 2, length(trim(v, ' ')) - 2) ELSE trim(v, ' ') END) AS f
    FROM fold_lines
),
cl AS (
    SELECT *, len(raw) AS n_fields, trim(line, ' ') = '' AS blank,
           CASE WHEN lower(f[1]) IN ('v1', 'time') THEN 'header'
                WHEN len(raw) <> 30 THEN 'field_count'
                WHEN list_bool_or(list_transform(f, lambda v: v = '')) THEN 'empty_field'
                WHEN list_bool_or(list_transform(f, lambda v: lower(v) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')))
                  OR list_bool_or(list_transform(f, lambda v: regexp_matches(v, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isfinite(TRY_CAST(v AS DOUBLE)))) THEN 'nonfinite'
                WHEN NOT list_bool_and(list_transform(f, lambda v: regexp_matches(v, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'not_number' END AS reason,
           TRY_CAST(regexp_extract(file_path, '(^|/)fold([0-9]+)/', 2) AS INTEGER) AS fold
    FROM fl
),
p AS (SELECT cl.*, prev.line AS prev_line FROM cl LEFT JOIN fold_lines prev ON prev.file_path = cl.file_path AND prev.line_no = cl.line_no - 1)
SELECT file_path, min(fold)::INTEGER AS fold, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE blank)::BIGINT AS n_blank,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL)::BIGINT AS n_accepted,
       count(*) FILTER (WHERE NOT blank AND reason IS NOT NULL)::BIGINT AS n_rejected,
       count(*) FILTER (WHERE prev_line IS NOT NULL AND prev_line = line)::BIGINT AS n_repeat,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL AND TRY_CAST(f[30] AS DOUBLE) >= 1)::BIGINT AS n_pos
FROM p GROUP BY file_path
