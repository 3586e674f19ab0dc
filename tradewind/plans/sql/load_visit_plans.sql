-- Every planned call, unchanged.
SELECT * FROM visit_plans
