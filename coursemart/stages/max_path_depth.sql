SELECT max(len(string_split(path, '/')))::INT AS lenght, lenght - 2 AS levels
FROM mdl_course_categories
