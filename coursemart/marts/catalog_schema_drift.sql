SELECT c.id::VARCHAR AS id, c.category::VARCHAR AS category, c.fullname, c.shortname, c.idnumber,
       c.format, make_timestamp(c.startdate * 1000000) AS startdate,
       make_timestamp(c.enddate * 1000000) AS enddate, c.visible::VARCHAR AS visible, c.lang,
       make_timestamp(c.timecreated * 1000000) AS timecreated,
       make_timestamp(c.timemodified * 1000000) AS timemodified,
       c.originalcourseid::VARCHAR AS originalcourseid,
       c.showactivitydates::VARCHAR AS showactivitydates,
       c.enablecompletion::VARCHAR AS enablecompletion
FROM mdl_course_next c
