SELECT * FROM mdl_course
