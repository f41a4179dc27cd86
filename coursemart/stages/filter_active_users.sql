SELECT * FROM mdl_user WHERE deleted <> 1 AND suspended <> 1
