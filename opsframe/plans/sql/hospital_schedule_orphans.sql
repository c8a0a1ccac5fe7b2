SELECT staff_id, count(*) AS shifts, min(week) AS first_week, max(week) AS last_week
FROM staff_schedule s WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff t WHERE t.staff_id = s.staff_id)
GROUP BY staff_id
