SELECT * FROM mdl_logstore_standard_log WHERE component = 'mod_bigbluebuttonbn'
