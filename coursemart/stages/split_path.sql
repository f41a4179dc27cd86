SELECT id, (generate_subscripts(string_split(path, '/'), 1) - 1)::INT AS position,
       unnest(string_split(path, '/')) AS piece
FROM mdl_course_categories
