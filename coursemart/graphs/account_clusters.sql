WITH RECURSIVE marks AS (
    SELECT id, 'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM mdl_user WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT id, 'number ' || trim(idnumber, ' ') FROM mdl_user WHERE trim(idnumber, ' ') <> ''
), reached AS (
    SELECT id AS user_id, id AS other FROM mdl_user
    UNION
    SELECT user_id, b.id FROM reached JOIN marks a ON a.id = other JOIN marks b ON b.mark = a.mark
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
