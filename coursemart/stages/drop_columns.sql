SELECT * EXCLUDE (summary, summaryformat, relativedatesmode) FROM mdl_course
