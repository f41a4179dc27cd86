SELECT id, idnumber,
       CASE WHEN regexp_full_match(idnumber, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(trunc(TRY_CAST(idnumber AS DECIMAL(38, 15))) AS BIGINT)
       END AS student_number
FROM mdl_user
