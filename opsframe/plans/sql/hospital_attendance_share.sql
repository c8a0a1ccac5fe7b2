SELECT present, count(*) AS shifts, (CASE WHEN (SELECT count(*) FROM staff_schedule) <> 0 THEN (CASE WHEN (count(*) < 0) <> ((SELECT count(*) FROM staff_schedule) < 0) THEN -((2 * abs(count(*)) * 100 + abs((SELECT count(*) FROM staff_schedule))) // (2 * abs((SELECT count(*) FROM staff_schedule)))) ELSE ((2 * abs(count(*)) * 100 + abs((SELECT count(*) FROM staff_schedule))) // (2 * abs((SELECT count(*) FROM staff_schedule)))) END) END)::BIGINT AS shifts_pct
FROM staff_schedule GROUP BY present
