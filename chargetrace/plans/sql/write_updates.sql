-- Uses: project_updates
SELECT * FROM project_updates
