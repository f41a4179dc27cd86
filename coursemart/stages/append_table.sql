SELECT * FROM mdl_user_enrolments
