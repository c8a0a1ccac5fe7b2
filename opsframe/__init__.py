"""opsframe: Spark jobs that clean and report on operational records.

Two report suites are built from a small set of DataFrame operators:

* ``opsframe.plans.fleet`` cleans a fleet maintenance log (text dates, repeated
  work-operation keys, free-text system names) and reports repair time by unit,
  period, technician, task and vehicle system.
* ``opsframe.plans.hospital`` cleans hospital stays and reports stays, bed
  capacity against demand, refusals, events, staffing and absence.

Every job is a lazy DataFrame plan built from Spark's built-in functions, so
Catalyst prunes columns, pushes filters into the Parquet scan and runs partial
aggregation before each shuffle.
"""

__version__ = "0.1.0"
