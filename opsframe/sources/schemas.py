"""Explicit schemas of the raw tables and the maintenance log's column names.

The raw tables arrive with dates as text and no declared keys; every column is
nullable.  Reading with these schemas (never inferring) keeps types stable
across files and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING, INT, LONG, DATE = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

# Fleet maintenance log, one row per work-order operation, as exported.
MAINTENANCE_RAW = _schema(
    ("equipo", STRING),
    ("ubicacion_tecnica", STRING),
    ("numero_otm", LONG),
    ("glosa", STRING),
    ("fecha", STRING),
    ("clase_de_otm", STRING),
    ("responsable", STRING),
    ("operacion", INT),
    ("tiempo_de_reparacion", INT),
    ("horas_hombre", INT),
    ("denominacion_del_sistema", STRING),
)

# Raw column name -> clean column name.  Three export headers lose a word, so
# the mapping is explicit rather than derived by snake-casing.
MAINTENANCE_CLEAN_NAMES = {
    "equipo": "equipo",
    "ubicacion_tecnica": "ubicacion_tecnica",
    "numero_otm": "numero_otm",
    "glosa": "glosa",
    "fecha": "fecha",
    "clase_de_otm": "clase_otm",
    "responsable": "responsable",
    "operacion": "operacion",
    "tiempo_de_reparacion": "tiempo_reparacion",
    "horas_hombre": "horas_hombre",
    "denominacion_del_sistema": "denominacion_sistema",
}

# Spreadsheet export headers of the same log, for CSV ingestion.  The first
# header may carry a byte-order mark, decoded correctly or as Latin-1 text.
MAINTENANCE_EXPORT_HEADERS = {
    "EQUIPO": "equipo",
    "\ufeffEQUIPO": "equipo",
    "ï»¿EQUIPO": "equipo",
    "UBICACION TECNICA": "ubicacion_tecnica",
    "NUMERO OTM": "numero_otm",
    "GLOSA": "glosa",
    "FECHA": "fecha",
    "CLASE DE OTM": "clase_de_otm",
    "RESPONSABLE": "responsable",
    "OPERACION": "operacion",
    "TIEMPO DE REPARACION": "tiempo_de_reparacion",
    "HORAS HOMBRE": "horas_hombre",
    "DENOMINACION DEL SISTEMA": "denominacion_del_sistema",
}

# The work-operation key used to find repeated rows.
MAINTENANCE_KEY = ("equipo", "fecha", "numero_otm", "operacion")

# The cleaned log every fleet report reads: clean names, a real date and the
# derived crew size right after the labour hours.
MAINTENANCE_CLEAN = _schema(
    ("equipo", STRING),
    ("ubicacion_tecnica", STRING),
    ("numero_otm", LONG),
    ("glosa", STRING),
    ("fecha", DATE),
    ("clase_otm", STRING),
    ("responsable", STRING),
    ("operacion", INT),
    ("tiempo_reparacion", INT),
    ("horas_hombre", INT),
    ("personal_involucrado", INT),
    ("denominacion_sistema", STRING),
)

PATIENTS_RAW = _schema(
    ("patient_id", STRING),
    ("name", STRING),
    ("age", INT),
    ("arrival_date", STRING),
    ("departure_date", STRING),
    ("service", STRING),
    ("satisfaction", INT),
)

SERVICES_WEEKLY = _schema(
    ("week", INT),
    ("month", INT),
    ("service", STRING),
    ("available_beds", INT),
    ("patients_request", INT),
    ("patients_admitted", INT),
    ("patients_refused", INT),
    ("patient_satisfaction", INT),
    ("staff_morale", INT),
    ("event", STRING),
)

STAFF = _schema(
    ("staff_id", STRING),
    ("staff_name", STRING),
    ("role", STRING),
    ("service", STRING),
)

STAFF_SCHEDULE = _schema(
    ("week", INT),
    ("staff_id", STRING),
    ("service", STRING),
    ("present", INT),
)

RAW_SCHEMAS = {
    "mtt_camiones": MAINTENANCE_RAW,
    "patients": PATIENTS_RAW,
    "services_weekly": SERVICES_WEEKLY,
    "staff": STAFF,
    "staff_schedule": STAFF_SCHEDULE,
}
