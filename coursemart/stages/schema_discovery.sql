SELECT ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       filled_rows
FROM information_schema.columns
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM mdl_course) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_rows
) USING (column_name)
WHERE table_name = 'mdl_course'
