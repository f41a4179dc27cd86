SELECT id, make_timestamp(timecreated * 1000000) AS timecreated,
       make_timestamp(timemodified * 1000000) AS timemodified,
       make_timestamp(startdate * 1000000) AS startdate,
       make_timestamp(enddate * 1000000) AS enddate
FROM mdl_course
