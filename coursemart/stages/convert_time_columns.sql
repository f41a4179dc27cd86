WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
)
SELECT u.id::VARCHAR AS id,
       make_timestamp(nullif(u.firstaccess, 0) * 1000000) AS firstaccesstime,
       make_timestamp(nullif(u.lastaccess, 0) * 1000000) AS lastaccesstime,
       make_timestamp(nullif(u.lastlogin, 0) * 1000000) AS lastlogintime,
       make_timestamp(nullif(u.currentlogin, 0) * 1000000) AS currentlogintime,
       make_timestamp(nullif(u.timecreated, 0) * 1000000) AS timecreated,
       make_timestamp(nullif(u.timemodified, 0) * 1000000) AS timemodified,
       make_timestamp(nullif(e.timestart, 0) * 1000000) AS enrol_user_timestart,
       make_timestamp(nullif(e.timeend, 0) * 1000000) AS enrol_user_timeend,
       make_timestamp(nullif(e.timecreated, 0) * 1000000) AS enrol_user_timecreated,
       make_timestamp(nullif(e.timemodified, 0) * 1000000) AS enrol_user_timemodified
FROM active u LEFT JOIN mdl_user_enrolments e ON e.userid = u.id
