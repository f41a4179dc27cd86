SELECT id, lastaccess, make_timestamp(nullif(lastaccess, 0) * 1000000) AS lastaccesstime
FROM mdl_user
