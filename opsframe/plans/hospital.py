"""Hospital operations: stays, bed capacity against demand, events and staffing.

Inputs are four raw tables: ``patients`` (one row per stay, dates as text),
``services_weekly`` (one row per week and service), ``staff`` (one row per
employee) and ``staff_schedule`` (one row per scheduled weekly shift).
``clean_patients`` parses the stay dates; the reports below take DataFrames
and stay lazy.  Service, event and role names group ignoring case and
accents; means and rates are exact and rounded half away from zero.

Each table is aggregated before it meets another one, so joins only ever see
one row per service or week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.dates import parse_date_ymd
from opsframe.functions.numeric import exact_mean, exact_pct, exact_ratio
from opsframe.functions.text import ci, equals_ci
from opsframe.operators.canonical import with_canonical
from opsframe.operators.grouping import (
    ci_key, count, count_if, group_ci, largest, rows, smallest, total,
)
from opsframe.sources import tables
from opsframe.sources.schemas import PATIENTS_RAW, SERVICES_WEEKLY, STAFF, STAFF_SCHEDULE

DEFAULT_SERVICE = "emergency"
PATIENT_COLUMNS = [f.name for f in PATIENTS_RAW.fields]
WEEKLY_COLUMNS = [f.name for f in SERVICES_WEEKLY.fields]


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, data_dir, "patients", PATIENTS_RAW)


def read_services_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, data_dir, "services_weekly", SERVICES_WEEKLY)


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, data_dir, "staff", STAFF)


def read_staff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, data_dir, "staff_schedule", STAFF_SCHEDULE)


# --------------------------------------------------------------------------
# Stays
# --------------------------------------------------------------------------

def _as_date(df: DataFrame, col: str) -> Column:
    if df.schema[col].dataType.typeName() == "date":
        return F.col(col)
    return parse_date_ymd(col)


def clean_patients(raw: DataFrame) -> DataFrame:
    """Both stay dates parsed from year-month-day text; other columns unchanged.

    Columns that are already dates are kept, so the job is idempotent.
    """
    return raw.withColumns({"arrival_date": _as_date(raw, "arrival_date"),
                            "departure_date": _as_date(raw, "departure_date")}
                           ).select(*PATIENT_COLUMNS)


def write_clean_patients(raw: DataFrame, location: str) -> DataFrame:
    """Store the typed stays as Parquet at ``location`` and read them back."""
    clean_patients(raw).write.mode("errorifexists").parquet(location)
    return raw.sparkSession.read.parquet(location)


def date_preview(raw: DataFrame) -> DataFrame:
    """Both parsed dates of every stay, before the table is rewritten."""
    return raw.select(_as_date(raw, "departure_date").alias("departure_date"),
                      _as_date(raw, "arrival_date").alias("arrival_date"))


def stay_days() -> Column:
    """Signed whole days from arrival to departure; NULL if either date is NULL."""
    return F.datediff("departure_date", "arrival_date")


def patient_summary(p: DataFrame) -> DataFrame:
    """One row: stays (not distinct patients), date range, satisfaction and age."""
    return p.agg(
        F.count("patient_id").alias("patients"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("departure_date").alias("last_departure"),
        exact_mean(F.sum("satisfaction"), F.count("satisfaction")).alias("avg_satisfaction"),
        F.min("satisfaction").alias("min_satisfaction"),
        F.max("satisfaction").alias("max_satisfaction"),
        exact_mean(F.sum("age"), F.count("age")).alias("avg_age"),
    )


def patients_by_service(p: DataFrame) -> DataFrame:
    """Stays, mean satisfaction and mean age per service, busiest first."""
    g = group_ci(p, ["service"], {
        "patients": count("patient_id"),
        "__sat": total("satisfaction"), "__sat_n": count("satisfaction"),
        "__age": total("age"), "__age_n": count("age")})
    return g.select("patients", "service",
                    exact_mean("__sat", "__sat_n").alias("avg_satisfaction"),
                    exact_mean("__age", "__age_n").alias("avg_age")
                    ).orderBy(F.desc("patients"), F.asc_nulls_first("service"))


def avg_patients_per_service(p: DataFrame) -> DataFrame:
    """Mean of the per-service stay counts, NULL service group included."""
    g = group_ci(p, ["service"], {"patients": count("patient_id")})
    return g.agg(exact_mean(F.sum("patients"), F.count(F.lit(1))).alias("avg_patients"))


def stay_lengths(p: DataFrame) -> DataFrame:
    """Length of every stay in days, in arrival order."""
    return p.select("arrival_date", "departure_date", stay_days().alias("stay_days")
                    ).orderBy(F.asc_nulls_first("arrival_date"))


def stay_extremes(p: DataFrame) -> DataFrame:
    """Longest and shortest stay in days."""
    return p.agg(F.max(stay_days()).alias("max_stay_days"),
                 F.min(stay_days()).alias("min_stay_days"))


def stay_by_service(p: DataFrame) -> DataFrame:
    """Mean stay length and mean satisfaction per service, longest stays first."""
    g = group_ci(p.withColumn("__stay", stay_days()), ["service"], {
        "__stay_sum": total("__stay"), "__stay_n": count("__stay"),
        "__sat": total("satisfaction"), "__sat_n": count("satisfaction")})
    return g.select("service", exact_mean("__stay_sum", "__stay_n").alias("avg_stay_days"),
                    exact_mean("__sat", "__sat_n").alias("avg_satisfaction")
                    ).orderBy(F.desc_nulls_last("avg_stay_days"), F.asc_nulls_first("service"))


def repeated_patient_ids(raw: DataFrame) -> DataFrame:
    """Patient ids on more than one row, with rows and distinct stays (NULLs equal)."""
    stays = raw.groupBy("patient_id", "arrival_date", "departure_date", "service").agg(
        F.count(F.lit(1)).alias("__n"))
    per_id = stays.groupBy("patient_id").agg(F.sum("__n").alias("row_count"),
                                              F.count(F.lit(1)).alias("distinct_stays"))
    return per_id.where(F.col("row_count") > 1)


def daily_census(p: DataFrame) -> DataFrame:
    """Stays in house per service and day (arrival <= day < departure).

    Rather than expanding every stay into its days, each stay adds +1 on its
    arrival day and -1 on its departure day.  Deltas are summed per spelling
    and day (a hash aggregate), a calendar of the spelling's days is added
    with zero deltas, and a running sum per spelling gives the census.  Work
    and shuffle volume grow with spellings x days, not with stays x length.
    """
    valid = p.where(F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
                    & (F.col("departure_date") > F.col("arrival_date")))
    moves = valid.select("service", F.explode(F.array(
        F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("departure_date").alias("day"), F.lit(-1).alias("delta")))).alias("m"))
    deltas = moves.groupBy("service", F.col("m.day").alias("day")).agg(
        F.sum(F.col("m.delta")).alias("delta"))
    span = deltas.groupBy("service").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("service", F.explode(F.sequence("lo", "hi")).alias("day"),
                           F.lit(0).cast("long").alias("delta"))
    per_day = deltas.unionByName(calendar).groupBy("service", "day").agg(
        F.sum("delta").alias("delta"))
    running = per_day.withColumn("in_house", F.sum("delta").over(
        Window.partitionBy("service").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    present = running.where(F.col("in_house") > 0)
    return group_ci(present, ["service"], {"in_house": total("in_house")}, plain_keys=["day"])


def approx_stay_quantiles(p: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile stay per service, exact n."""
    keyed = with_canonical(p.select("service", stay_days().alias("stay")), "service", "__svc")
    g = keyed.groupBy("__svc").agg(
        F.min("service").alias("service"), F.count("stay").alias("n"),
        F.percentile_approx("stay", [0.5, 0.9], accuracy).alias("__q"))
    return g.where(F.col("n") > 0).select(
        "service", "n", F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"))


def approx_distinct_patients(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct patient ids per service (HyperLogLog++ sketches)."""
    keyed = with_canonical(raw.select("service", "patient_id"), "service", "__svc")
    return keyed.groupBy("__svc").agg(
        F.min("service").alias("service"),
        F.approx_count_distinct("patient_id", rsd).alias("patients_estimate")
    ).select("service", "patients_estimate")


# --------------------------------------------------------------------------
# Weekly capacity, demand and events
# --------------------------------------------------------------------------

def _monthly(sw: DataFrame) -> DataFrame:
    return sw.groupBy("month").agg(
        F.sum("patients_admitted").alias("admitted"),
        F.sum("patients_refused").alias("refused"),
        exact_mean(F.sum("patient_satisfaction"), F.count("patient_satisfaction"))
        .alias("avg_satisfaction"),
        exact_mean(F.sum("staff_morale"), F.count("staff_morale")).alias("avg_morale"))


def months_by_refusals(sw: DataFrame) -> DataFrame:
    """Admissions, refusals, satisfaction and morale per month, most refusals first."""
    return _monthly(sw).orderBy(F.desc_nulls_last("refused"), F.asc_nulls_first("month"))


def months_by_satisfaction(sw: DataFrame) -> DataFrame:
    """The same monthly rows, lowest mean satisfaction first."""
    return _monthly(sw).orderBy(F.asc_nulls_first("avg_satisfaction"),
                                F.asc_nulls_first("month"))


def _capacity(sw: DataFrame) -> DataFrame:
    return group_ci(sw, ["service"], {
        "max_beds": largest("available_beds"),
        "__beds": total("available_beds"), "__beds_n": count("available_beds"),
        "max_demand": largest("patients_request"),
        "__req": total("patients_request"), "__req_n": count("patients_request"),
        "__admitted": total("patients_admitted"), "__refused": total("patients_refused")})


def capacity_vs_demand(sw: DataFrame) -> DataFrame:
    """Bed capacity against patient demand per service."""
    return _capacity(sw).select(
        "service", "max_beds", exact_ratio("__beds", "__beds_n", 0).alias("avg_beds"),
        "max_demand", exact_ratio("__req", "__req_n", 0).alias("avg_demand"),
        (F.col("__admitted") + F.col("__refused")).alias("total_patients"))


def expansion_needed(sw: DataFrame) -> DataFrame:
    """Services whose rounded mean demand meets or exceeds their maximum beds."""
    g = _capacity(sw).select("service", "max_beds",
                             exact_ratio("__req", "__req_n", 0).alias("avg_demand"))
    factor = exact_ratio("avg_demand", "max_beds", 2)
    return g.withColumn("expansion_factor", factor).where(F.col("expansion_factor") >= 1.0)


def peak_demand(sw: DataFrame) -> DataFrame:
    """Peak demand over peak beds per service, worst first."""
    return _capacity(sw).select(
        "service", "max_beds", "max_demand",
        exact_ratio("max_demand", "max_beds", 2).alias("peak_ratio")
    ).orderBy(F.desc_nulls_last("peak_ratio"), F.asc_nulls_first("service"))


def service_weeks(sw: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """All weekly rows of one service."""
    return sw.where(equals_ci("service", service)).select(*WEEKLY_COLUMNS)


def refusal_rate(sw: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Monthly refusal percentage of one service, worst month first."""
    g = service_weeks(sw, service).groupBy("month").agg(
        F.sum("patients_request").alias("requested"),
        F.sum("patients_refused").alias("refused"),
        exact_mean(F.sum("patient_satisfaction"), F.count("patient_satisfaction"))
        .alias("avg_satisfaction"))
    return g.withColumn("refused_pct", exact_pct("refused", "requested", 2)).orderBy(
        F.desc_nulls_last("refused_pct"), F.asc_nulls_first("month"))


def event_counts(sw: DataFrame) -> DataFrame:
    """Service-weeks per event (non-NULL events counted)."""
    return group_ci(sw, ["event"], {"service_weeks": count("event")}).select(
        "service_weeks", "event")


def event_demand(sw: DataFrame) -> DataFrame:
    """Total patient requests per event."""
    return group_ci(sw, ["event"], {"requested": total("patients_request")})


def event_months(sw: DataFrame) -> DataFrame:
    """One representative weekly row per month and event."""
    row = F.struct("week", "service", "patients_request")
    # The first row is a minimum, which combines before the shuffle.
    first = sw.groupBy("month", "event").agg(F.min(row).alias("row")).groupBy("month", ci("event").alias(ci_key("event"))).agg(
        F.min("event").alias("event"), F.min("row").alias("row"))
    return first.select("month", "event", "row.patients_request", F.lit(1).alias("row_num")).orderBy(
        F.asc_nulls_first("event"), F.asc_nulls_first("month"))


def event_morale(sw: DataFrame) -> DataFrame:
    """Rounded mean, minimum and maximum staff morale per event, lowest mean first."""
    g = group_ci(sw, ["event"], {"__m": total("staff_morale"), "__n": count("staff_morale"),
                                 "min_morale": smallest("staff_morale"),
                                 "max_morale": largest("staff_morale")})
    unrounded = F.try_divide(F.col("__m").cast("decimal(38,0)"), F.col("__n").cast("decimal(38,0)"))
    return g.orderBy(F.asc_nulls_first(unrounded), F.asc_nulls_first("event")).select(
        "event", exact_ratio("__m", "__n", 0).alias("avg_morale"), "min_morale", "max_morale")


def event_refusal_rate(sw: DataFrame) -> DataFrame:
    """Refusal percentage per event across all services."""
    g = group_ci(sw, ["event"], {"service_weeks": rows(),
                                 "requested": total("patients_request"),
                                 "refused": total("patients_refused")})
    return g.withColumn("refused_pct", exact_pct("refused", "requested", 2)).orderBy(
        F.desc_nulls_last("refused_pct"), F.asc_nulls_first("event"))


# --------------------------------------------------------------------------
# Staff and attendance
# --------------------------------------------------------------------------

def staff_by_service(st: DataFrame) -> DataFrame:
    """Employees per home service, largest first."""
    return group_ci(st, ["service"], {"staff": count("staff_id")}).orderBy(
        F.desc("staff"), F.asc_nulls_first("service"))


def staff_by_service_role(st: DataFrame) -> DataFrame:
    """Employees per service and role."""
    return group_ci(st, ["service", "role"], {"staff": rows()})


def staff_by_role(st: DataFrame) -> DataFrame:
    """Employees per role."""
    return group_ci(st, ["role"], {"staff": rows()})


def attendance_share(ss: DataFrame) -> DataFrame:
    """Shifts per attendance flag and their whole-number share of all shifts.

    The grand total is a window over the grouped rows: one row per flag value
    (0, 1, NULL), so the single-partition window sees three rows.
    """
    g = ss.groupBy("present").agg(F.count(F.lit(1)).alias("shifts")).withColumn(
        "__all", F.sum("shifts").over(Window.partitionBy()))
    return g.select("present", "shifts", exact_pct("shifts", "__all", 0).alias("shifts_pct"))


def _attendance_aggs() -> dict:
    return {"presences": count_if(F.col("present") == 1),
            "absences": count_if(F.col("present") == 0),
            "shifts": rows()}


def absence_by_service(ss: DataFrame) -> DataFrame:
    """Presences, absences and absence percentage per service."""
    g = group_ci(ss, ["service"], _attendance_aggs())
    return g.withColumn("absence_pct", exact_pct("absences", "shifts", 2))


def absence_by_week(ss: DataFrame) -> DataFrame:
    """Presences, absences and absence percentage per week."""
    g = ss.groupBy("week").agg(
        F.count_if(F.col("present") == 1).alias("presences"),
        F.count_if(F.col("present") == 0).alias("absences"),
        F.count(F.lit(1)).alias("shifts"))
    return g.withColumn("absence_pct", exact_pct("absences", "shifts", 2))


def unstaffed_week_count(ss: DataFrame) -> DataFrame:
    """Weeks whose known attendance flags sum to exactly 0.

    A week whose flags are all NULL has no sum and is not counted.
    """
    weekly = ss.where(F.col("week").isNotNull()).groupBy("week").agg(
        F.sum("present").alias("__present"))
    return weekly.agg(F.count_if(F.col("__present") == 0).alias("unstaffed_weeks"))


def _unstaffed_weeks(ss: DataFrame) -> DataFrame:
    """Weeks with no shift marked present (all-NULL weeks included)."""
    return absence_by_week(ss).where(F.col("week").isNotNull() & (F.col("presences") == 0))


def unstaffed_week_events(sw: DataFrame, ss: DataFrame) -> DataFrame:
    """Events, and the row with the smallest service, of each unstaffed week."""
    row = F.struct("service", "event")
    first = sw.groupBy("week", "event").agg(F.min(row).alias("row")).groupBy("week", ci("event").alias(ci_key("event"))).agg(
        F.min("row").alias("row")).select("week", "row.event", "row.service")
    weeks = _unstaffed_weeks(ss).select("week", "presences", "absence_pct")
    return first.join(weeks, "week").select(
        "week", "event", "service", "presences", "absence_pct"
    ).orderBy("week", F.asc_nulls_first("event"))


def unstaffed_by_service_event(sw: DataFrame, ss: DataFrame) -> DataFrame:
    """How many unstaffed weeks each (service, event) pair was recorded in."""
    distinct_rows = sw.select("week", "service", "event").distinct()
    weeks = _unstaffed_weeks(ss).select("week")
    kept = distinct_rows.join(weeks, "week", "left_semi")
    return group_ci(kept, ["service", "event"], {"unstaffed_weeks": rows()}).orderBy(
        F.desc("unstaffed_weeks"), F.asc_nulls_first("service"), F.asc_nulls_first("event"))


def satisfaction_vs_morale(patients: DataFrame, sw: DataFrame) -> DataFrame:
    """Mean patient satisfaction beside mean staff morale per service.

    Both tables are aggregated per service first; the join then matches one
    row per service on each side.
    """
    a = group_ci(patients.where(F.col("service").isNotNull()), ["service"],
                 {"__s": total("satisfaction"), "__n": count("satisfaction")}, keep_ci_keys=True)
    b = group_ci(sw.where(F.col("service").isNotNull()), ["service"],
                 {"__m": total("staff_morale"), "__k": count("staff_morale")}, keep_ci_keys=True)
    key = ci_key("service")
    joined = a.alias("a").join(b.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"))
    return joined.select(
        F.least(F.col("a.service"), F.col("b.service")).alias("service"),
        exact_mean(F.col("a.__s"), F.col("a.__n")).alias("avg_satisfaction"),
        exact_mean(F.col("b.__m"), F.col("b.__k")).alias("avg_morale"),
    ).orderBy(F.desc_nulls_last("avg_satisfaction"), "service")


def service_scorecard(p: DataFrame, sw: DataFrame, ss: DataFrame) -> DataFrame:
    """One row per service with stays, demand, refusals, morale and absence.

    Each table is aggregated per service on its own; the three small results
    are stacked and merged per service, so no join multiplies rows and a
    service missing from a table simply has NULL measures from it.
    """
    key = ci_key("service")
    stays = group_ci(p.where(F.col("service").isNotNull()).withColumn("__stay", stay_days()),
                     ["service"], {"stays": rows(), "__stay_sum": total("__stay"),
                                   "__stay_n": count("__stay"), "__sat": total("satisfaction"),
                                   "__sat_n": count("satisfaction")}, keep_ci_keys=True
                     ).select(key, "service", "stays",
                              exact_mean("__stay_sum", "__stay_n").alias("avg_stay_days"),
                              exact_mean("__sat", "__sat_n").alias("avg_satisfaction"))
    demand = group_ci(sw.where(F.col("service").isNotNull()), ["service"], {
        "requested": total("patients_request"), "refused": total("patients_refused"),
        "__m": total("staff_morale"), "__k": count("staff_morale")}, keep_ci_keys=True
    ).select(key, "service", "requested", "refused",
             exact_pct("refused", "requested", 2).alias("refused_pct"),
             exact_mean("__m", "__k").alias("avg_morale"))
    shifts = group_ci(ss.where(F.col("service").isNotNull()), ["service"],
                      _attendance_aggs(), keep_ci_keys=True
                      ).select(key, "service", "shifts",
                               exact_pct("absences", "shifts", 2).alias("absence_pct"))
    stacked = stays.unionByName(demand, allowMissingColumns=True).unionByName(
        shifts, allowMissingColumns=True)
    measures = ["stays", "avg_stay_days", "avg_satisfaction", "requested", "refused",
                "refused_pct", "avg_morale", "shifts", "absence_pct"]
    merged = stacked.groupBy(key).agg(F.min("service").alias("service"),
                                      *[F.max(m).alias(m) for m in measures])
    return merged.select("service", *measures)


def service_spellings(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw service spelling per table with its group's canonical spelling.

    ``named_tables`` maps a table name to a DataFrame with a ``service``
    column.  Spellings are counted per table with a hash aggregate; only the
    small set of distinct spellings is then grouped ignoring case and accents.
    """
    counted = None
    for name, df in named_tables.items():
        part = df.where(F.col("service").isNotNull()).groupBy("service").agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_table"), F.col("service").alias("spelling"), "row_count")
        counted = part if counted is None else counted.unionByName(part)
    canonical = F.min("spelling").over(Window.partitionBy(ci("spelling")))
    return counted.select("source_table", "spelling", canonical.alias("canonical"), "row_count")


def schedule_orphans(staff: DataFrame, ss: DataFrame) -> DataFrame:
    """Scheduled employees missing from the roster, with their shifts and weeks.

    Shifts are aggregated per employee before the anti-join, so the join sees
    one row per scheduled employee.
    """
    per_id = ss.where(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("shifts"), F.min("week").alias("first_week"),
        F.max("week").alias("last_week"))
    return per_id.join(staff.select("staff_id"), "staff_id", "left_anti")


def quality_report(patients: DataFrame, sw: DataFrame, ss: DataFrame,
                   quarantine_location: str | None = None) -> DataFrame:
    """One row of defect counts across the raw hospital tables.

    Stays whose arrival or departure text does not parse are written, raw
    text kept, to ``quarantine_location`` when it is given.
    """
    arrival, departure = parse_date_ymd("arrival_date"), parse_date_ymd("departure_date")
    bad_arrival = F.col("arrival_date").isNotNull() & arrival.isNull()
    bad_departure = F.col("departure_date").isNotNull() & departure.isNull()
    if quarantine_location:
        patients.where(bad_arrival | bad_departure).write.mode("errorifexists").parquet(
            quarantine_location)
    stats = patients.agg(
        F.count(F.lit(1)).alias("patient_rows"),
        F.count_if(bad_arrival).alias("bad_arrivals"),
        F.count_if(bad_departure).alias("bad_departures"),
        F.count_if(F.col("departure_date").isNull()).alias("null_departures"),
        F.count_if(departure < arrival).alias("reversed_stays"),
        F.count_if(F.col("service").isNull()).alias("null_services"))
    distinct_patients = patients.distinct().agg(F.count(F.lit(1))).scalar()
    repeated = (patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.count(F.lit(1))).scalar())
    week_copies = sw.agg(F.count(F.lit(1))).scalar() - sw.distinct().agg(F.count(F.lit(1))).scalar()
    null_present = ss.agg(F.count_if(F.col("present").isNull())).scalar()
    return stats.select(
        "patient_rows",
        (F.col("patient_rows") - distinct_patients).alias("patient_copies"),
        repeated.alias("repeated_ids"),
        "bad_arrivals", "bad_departures", "null_departures", "reversed_stays", "null_services",
        week_copies.alias("week_copies"), null_present.alias("null_present"))


def absence_streaks(schedule: DataFrame) -> DataFrame:
    """Longest run of consecutive scheduled weeks that each employee was absent.

    A week counts as absent when a shift was missed and none was worked.  A
    week without a shift does not end a streak; the earliest of equals is shown.
    """
    missed, worked = F.count_if(F.col("present") == 0), F.count_if(F.col("present") == 1)
    weeks = schedule.groupBy("staff_id", "week").agg(((missed > 0) & (worked == 0)).alias("absent"))
    in_order = Window.partitionBy("staff_id").orderBy("week")
    # The number of weeks so far that were not absent names a streak.
    streaks = weeks.withColumn("streak", F.count_if(~F.col("absent")).over(in_order)).groupBy("staff_id", "streak").agg(
        F.count("week").alias("weeks"), F.count_if("absent").alias("length"),
        F.min(F.when(F.col("absent"), F.col("week"))).alias("start"), F.max(F.when(F.col("absent"), F.col("week"))).alias("end"))
    longest = F.min(F.struct((-F.col("length")).alias("length"), "start", "end"))
    found = streaks.groupBy("staff_id").agg(F.sum("weeks").alias("scheduled_weeks"), F.sum("length").alias("absent_weeks"),
                                            longest.alias("longest"))
    return found.select("staff_id", "scheduled_weeks", "absent_weeks", (-F.col("longest.length")).alias("longest_streak"),
                        F.col("longest.start").alias("streak_start"), F.col("longest.end").alias("streak_end"))


def readmissions(p: DataFrame, days: int = 30) -> DataFrame:
    """Share of stays followed by the same patient's return within ``days`` days, per service.

    A return to any service counts; one on the day of departure is a transfer
    and does not.  Repeated rows are one stay.  Stays with a missing date, or a
    departure before the arrival, are left out.
    """
    valid = p.select("patient_id", "service", "arrival_date", "departure_date").where(
        F.col("departure_date") >= F.col("arrival_date"))
    stays = with_canonical(valid, "service", "shown").select(
        "patient_id", "shown", "arrival_date", "departure_date").distinct()
    # Departures and arrivals on one time line for each patient: a stay looks ahead for an arrival.
    leaves = stays.select("patient_id", F.col("shown").alias("service"), F.unix_date("departure_date").alias("day"),
                          F.lit(False).alias("arrives"))
    comes = stays.select("patient_id", F.lit(None).cast("string").alias("service"),
                         F.unix_date("arrival_date").alias("day"), F.lit(True).alias("arrives")).distinct()
    ahead = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    seen = leaves.unionByName(comes).withColumn("back", F.coalesce(F.max("arrives").over(ahead), F.lit(False)))
    g = seen.where(~F.col("arrives")).groupBy("service").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("back").alias("readmitted"))
    return g.withColumn("readmitted_pct", exact_pct("readmitted", "stays", 2))


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are known; NULL if either has fewer than two values."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varied, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)), 4))


def refusal_drivers(sw: DataFrame, ss: DataFrame) -> DataFrame:
    """How the share of refused patients moves with demand, beds, staff absence and morale.

    One row per service; each of its weeks is an observation.  Absence is the
    share of the week's shifts that were missed.
    """
    key = ci_key("service")
    absence = group_ci(ss, ["service"], {"missed": count_if(F.col("present") == 0), "known": count("present"),
                                         "shifts": rows()}, plain_keys=["week"], keep_ci_keys=True)
    absence = absence.where(F.col("known") > 0).select(
        F.col(key).alias("__of"), F.col("week").alias("__week"), (F.col("missed") / F.col("shifts")).alias("absence"))
    weeks = sw.select("*", ci("service").alias(key)).join(
        absence, (F.col(key) == F.col("__of")) & (F.col("week") == F.col("__week")), "left")
    refused = F.try_divide(F.col("patients_refused").cast("double"), F.col("patients_request").cast("double"))
    return weeks.groupBy(key).agg(
        F.min("service").alias("service"), F.count(F.lit(1)).alias("service_weeks"),
        _correlation(refused, F.col("patients_request")).alias("refused_vs_demand"),
        _correlation(refused, F.col("available_beds")).alias("refused_vs_beds"),
        _correlation(refused, F.col("absence")).alias("refused_vs_absence"),
        _correlation(refused, F.col("staff_morale")).alias("refused_vs_morale")).drop(key)


def service_week_occupancy(p: DataFrame, sw: DataFrame) -> DataFrame:
    """Patients in house per service and week beside the available beds.

    Weeks start on 1 January; week 53 has the one or two days that remain.
    The beds of a week number hold for every year, as their table has no year.
    """
    census = with_canonical(daily_census(p), "service", "shown")
    day_of_year = F.dayofyear("day")
    weekly = census.groupBy(F.col("shown").alias("service"), F.year("day").alias("year"),
                            F.ceil(day_of_year / 7).cast("int").alias("week")).agg(
        F.sum("in_house").alias("patient_days"), F.max("in_house").alias("peak_in_house"))
    beds = group_ci(sw, ["service"], {"available_beds": largest("available_beds")}, plain_keys=["week"],
                    keep_ci_keys=True).select(F.col(ci_key("service")).alias("__of"), F.col("week").alias("__week"),
                                              "available_beds")
    last_day = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    days = F.least(F.lit(7), last_day - 7 * (F.col("week") - 1))
    return weekly.join(beds, (ci("service") == F.col("__of")) & (F.col("week") == F.col("__week")), "left").select(
        "service", "year", "week", "patient_days", "peak_in_house", "available_beds",
        exact_pct("patient_days", F.col("available_beds") * days, 2).alias("occupancy_pct"))
