SELECT * RENAME (firstaccess AS firstaccesstime, lastaccess AS lastaccesstime,
                 lastlogin AS lastlogintime, currentlogin AS currentlogintime)
FROM mdl_user
