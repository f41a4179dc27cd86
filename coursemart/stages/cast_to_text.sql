SELECT COLUMNS(*)::VARCHAR FROM mdl_enrol
