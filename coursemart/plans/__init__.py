"""The platform's data model, expressed as lazy DataFrame plans shared by the jobs."""
