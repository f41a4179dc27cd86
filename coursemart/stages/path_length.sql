SELECT id, path, len(string_split(path, '/'))::INT AS lenght FROM mdl_course_categories
