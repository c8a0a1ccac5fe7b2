SELECT month, sum(patients_admitted)::BIGINT AS admitted, sum(patients_refused)::BIGINT AS refused,
       (CASE WHEN count(patient_satisfaction) <> 0 THEN (CASE WHEN (sum(patient_satisfaction) < 0) <> (count(patient_satisfaction) < 0) THEN -((2 * abs(sum(patient_satisfaction)) * 10000 + abs(count(patient_satisfaction))) // (2 * abs(count(patient_satisfaction)))) ELSE ((2 * abs(sum(patient_satisfaction)) * 10000 + abs(count(patient_satisfaction))) // (2 * abs(count(patient_satisfaction)))) END)::DOUBLE / 10000 END) AS avg_satisfaction,
       (CASE WHEN count(staff_morale) <> 0 THEN (CASE WHEN (sum(staff_morale) < 0) <> (count(staff_morale) < 0) THEN -((2 * abs(sum(staff_morale)) * 10000 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) ELSE ((2 * abs(sum(staff_morale)) * 10000 + abs(count(staff_morale))) // (2 * abs(count(staff_morale)))) END)::DOUBLE / 10000 END) AS avg_morale
FROM services_weekly GROUP BY month ORDER BY refused DESC NULLS LAST
