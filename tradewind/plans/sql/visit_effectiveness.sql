-- Planned, made, kept and effective calls per salesman and week, with rates.
WITH a AS (
  SELECT salesman_code, period_time, sum(plan) AS planned,
         sum(visit_call) AS made,
         sum(call_plan) AS kept, sum(effective_call) AS effective, sum(visit_minute) AS minutes
  FROM visit_plans GROUP BY salesman_code, period_time
)
SELECT salesman_code, period_time, planned, made, kept, effective, minutes,
       CASE WHEN made <> 0 THEN CAST(effective AS DOUBLE) / made END AS strike_rate,
       CASE WHEN planned <> 0 THEN CAST(kept AS DOUBLE) / planned END AS plan_kept
FROM a
