SELECT count(*) AS unstaffed_weeks FROM (
  SELECT week FROM staff_schedule WHERE week IS NOT NULL GROUP BY week HAVING sum(present) = 0) w
