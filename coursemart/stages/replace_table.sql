SELECT * FROM mdl_enrol
