SELECT * FROM mtt_camiones
