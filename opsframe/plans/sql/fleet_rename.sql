SELECT equipo, ubicacion_tecnica, numero_otm, glosa, fecha, clase_de_otm AS clase_otm,
       responsable, operacion, tiempo_de_reparacion AS tiempo_reparacion, horas_hombre,
       denominacion_del_sistema AS denominacion_sistema
FROM mtt_camiones
