SELECT id AS categoryid, name AS category_name, depth, parent, path,
       len(string_split(path, '/'))::INT AS lenght, visible AS category_visible
FROM mdl_course_categories
