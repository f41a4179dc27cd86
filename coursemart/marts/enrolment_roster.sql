WITH active AS (
    SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
)
SELECT u.id::VARCHAR AS id, u.confirmed::VARCHAR AS confirmed, u.deleted::VARCHAR AS deleted,
       u.suspended::VARCHAR AS suspended, u.mnethostid::VARCHAR AS mnethostid,
       u.idnumber, u.username, u.firstname, u.lastname, u.email,
       make_timestamp(nullif(u.firstaccess, 0) * 1000000) AS firstaccesstime,
       make_timestamp(nullif(u.lastaccess, 0) * 1000000) AS lastaccesstime,
       make_timestamp(nullif(u.lastlogin, 0) * 1000000) AS lastlogintime,
       make_timestamp(nullif(u.currentlogin, 0) * 1000000) AS currentlogintime,
       make_timestamp(nullif(u.timecreated, 0) * 1000000) AS timecreated,
       make_timestamp(nullif(u.timemodified, 0) * 1000000) AS timemodified,
       e.status::VARCHAR AS enrol_user_status, e.enrolid::VARCHAR AS enrol_user_enrolid,
       make_timestamp(nullif(e.timestart, 0) * 1000000) AS enrol_user_timestart,
       make_timestamp(nullif(e.timeend, 0) * 1000000) AS enrol_user_timeend,
       e.modifierid::VARCHAR AS enrol_user_modifierid,
       make_timestamp(nullif(e.timecreated, 0) * 1000000) AS enrol_user_timecreated,
       make_timestamp(nullif(e.timemodified, 0) * 1000000) AS enrol_user_timemodified,
       m.enrol AS enrol_enrol, m.status::VARCHAR AS enrol_status,
       coalesce(m.courseid, 0)::VARCHAR AS enrol_courseid, m.name AS enrol_name,
       m.enrolperiod::VARCHAR AS enrol_period, m.enrolstartdate::VARCHAR AS enrol_startdate,
       m.enrolenddate::VARCHAR AS enrol_enddate, m.roleid::VARCHAR AS enrol_roleid,
       coalesce(r.shortname, 'no_enroled') AS role_name
FROM active u
LEFT JOIN mdl_user_enrolments e ON e.userid = u.id
LEFT JOIN mdl_enrol m ON m.id = e.enrolid
LEFT JOIN mdl_role r ON r.id = m.roleid
