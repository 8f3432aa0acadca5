-- Accepted fold-file lines as typed rows.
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
)
SELECT line_id, file_path, line_no, fold, list_transform(f[1:29], lambda v: v::DOUBLE) AS features,
       CASE WHEN f[30]::DOUBLE < 1 THEN -1 ELSE 1 END AS y
FROM cl WHERE NOT blank AND reason IS NULL
