SELECT month, shown AS event, patients_request, row_num::INTEGER AS row_num FROM (
  SELECT month, patients_request, min(event) OVER (PARTITION BY month, lower(strip_accents(event))) AS shown,
         row_number() OVER (PARTITION BY month, lower(strip_accents(event)) ORDER BY week NULLS FIRST, service NULLS FIRST,
                            patients_request NULLS FIRST) AS row_num
  FROM services_weekly) r WHERE row_num = 1 ORDER BY event NULLS FIRST, month NULLS FIRST
