"""Fleet maintenance: clean the raw work-order log, then report repair time.

The raw log has text dates, repeated work-operation keys, spelling variants
and free-text system names.  ``clean_log`` turns it into the twelve-column
log every report reads (called C below):

1. clean column names (explicit mapping),
2. ``fecha`` parsed from day/month/year text,
3. every row of a repeated (unit, date, order, operation) key removed,
4. crew size ``personal_involucrado`` derived right after ``horas_hombre``,
5. vehicle system names unified by ordered fragment rules.

All functions here take and return DataFrames. Steps 1 and 3 write two small
tables while the plan is built; the rest is lazy, so a report over C only reads
the columns it needs and Spark prunes the rest at the scan.
Text keys group ignoring case and accents (``group_ci``); shares and means
are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.functions.dates import parse_date_dmy
from opsframe.functions.numeric import exact_mean, exact_pct, exact_ratio
from opsframe.functions.text import ci, contains_ci, equals_ci
from opsframe.operators import cleaning
from opsframe.operators.canonical import with_canonical
from opsframe.operators.grouping import (
    ci_key, count, count_distinct_ci, distinct_ci, group_ci, largest, rows, smallest, total,
)
from opsframe.session import storage_root
from opsframe.sources import tables
from opsframe.sources.schemas import (
    MAINTENANCE_CLEAN, MAINTENANCE_CLEAN_NAMES, MAINTENANCE_KEY, MAINTENANCE_RAW,
)

# Ordered recoding rules for vehicle system names: the first fragment found in
# the name (ignoring case and accents) decides its label.
SYSTEM_RULES = (
    ("cami", "CAMION"),
    ("plata", "PLATAFORMA"),
    ("barra", "BARRA LINK INFERIOR"),
    ("cabina", "SISTEMA CABINA"),
    ("chasi", "CHASIS"),
)

CONTRACT_THRESHOLD_DAYS = 30
DEFAULT_UNIT = "HT0007"
DEFAULT_SYSTEM_FRAGMENT = "cami"
DEFAULT_TOP_K = 10

TIME = "tiempo_reparacion"
SYSTEM = "denominacion_sistema"
RAW_COLUMNS = [f.name for f in MAINTENANCE_RAW.fields]
CLEAN_COLUMNS = [f.name for f in MAINTENANCE_CLEAN.fields]
PURGED_COLUMNS = [c for c in CLEAN_COLUMNS if c != "personal_involucrado"]


# --------------------------------------------------------------------------
# Cleaning steps
# --------------------------------------------------------------------------

def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with its explicit schema: raw names, ``fecha`` as text."""
    return tables.scan_table(spark, data_dir, "mtt_camiones", MAINTENANCE_RAW)


def rename(df: DataFrame) -> DataFrame:
    """Rename the raw columns to the clean names; clean names stay as they are."""
    return cleaning.rename_columns(df, MAINTENANCE_CLEAN_NAMES)


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse ``fecha`` from day/month/year text; a date column is left as it is."""
    if isinstance(df.schema["fecha"].dataType, T.DateType):
        return df
    return df.withColumn("fecha", parse_date_dmy("fecha"))


def prepare(raw: DataFrame) -> DataFrame:
    """Clean names and parsed dates, every raw row kept."""
    return parse_dates(rename(raw)).select(*PURGED_COLUMNS)


def purge_duplicates(prepared: DataFrame) -> DataFrame:
    """Remove every row of a repeated work-operation key, first copy included.

    The unit code compares ignoring case and accents; a key with a NULL part
    never matches another, so such rows stay.
    """
    return cleaning.purge_duplicate_keys(prepared, MAINTENANCE_KEY, ci_keys=("equipo",))


def keep_first_order() -> list[str]:
    """Row order deciding which copy of a key survives ``dedupe_keep_first``."""
    key_first = ["fecha", "equipo", "numero_otm", "operacion"]
    return [*key_first, *[c for c in PURGED_COLUMNS if c not in key_first]]


def dedupe_keep_first(prepared: DataFrame) -> DataFrame:
    """Keep one row per work-operation key (the first in ``keep_first_order``)."""
    return cleaning.dedupe_keep_first(prepared, MAINTENANCE_KEY, keep_first_order(),
                                      ci_keys=("equipo",))


def add_crew_size(df: DataFrame) -> DataFrame:
    """``personal_involucrado``: labour hours over repair time, exact, to a whole number.

    NULL when either is NULL or the repair time is 0.
    """
    crew = exact_ratio("horas_hombre", TIME, 0).cast("int")
    return cleaning.add_column_after(df, "personal_involucrado", crew, "horas_hombre")


def recode_systems(df: DataFrame) -> DataFrame:
    """Unify vehicle system names with ``SYSTEM_RULES``; others and NULL stay."""
    return df.withColumn(SYSTEM, cleaning.recode_first_match(SYSTEM, SYSTEM_RULES))


def clean_log(raw: DataFrame) -> DataFrame:
    """The whole cleaning job as one lazy plan: raw (or clean) log to C.

    Running it on its own output returns the same rows.
    """
    purged = purge_duplicates(prepare(raw))
    return recode_systems(add_crew_size(purged)).select(*CLEAN_COLUMNS)


def write_clean_log(raw: DataFrame, location: str) -> DataFrame:
    """Run the cleaning job, store C as Parquet at ``location`` and read it back."""
    clean_log(raw).write.mode("errorifexists").parquet(location)
    return read_clean_log(raw.sparkSession, location)


def read_clean_log(spark: SparkSession, location: str) -> DataFrame:
    """A cleaned log stored earlier."""
    return spark.read.schema(MAINTENANCE_CLEAN).parquet(location)


def working_copy(raw: DataFrame, location: str) -> DataFrame:
    """A typed copy of the raw log stored at ``location``.

    The table is created empty with raw names, a real date column and text
    columns that compare ignoring case and accents; the parsed rows are then
    appended by position.  Returns the stored rows with plain string types.
    """
    spark = raw.sparkSession
    schema = T.StructType([
        T.StructField(f.name, T.DateType() if f.name == "fecha" else f.dataType, True)
        for f in MAINTENANCE_RAW.fields
    ])
    name = tables.create_table(spark, schema, location, collation="UNICODE_CI_AI")
    tables.insert_select(parse_dates(raw).select(*RAW_COLUMNS), name)
    return tables.as_plain_strings(spark.table(name))


def parsed_dates_preview(raw: DataFrame) -> DataFrame:
    """Raw date text beside its parsed date, for every raw row."""
    r = rename(raw)
    return r.select("equipo", "numero_otm", "operacion", F.col("fecha").alias("fecha_text"),
                    parse_date_dmy("fecha").alias("fecha"))


_BINARY_KEY = ["fecha", "numero_otm", "operacion"]


def _key_columns() -> list[Column]:
    """The work-operation key: binary parts first, the unit code collated last."""
    return [*map(F.col, _BINARY_KEY), ci("equipo").alias("__unit")]


def duplicate_keys(prepared: DataFrame) -> DataFrame:
    """Work-operation keys found on more than one row, with their row count."""
    return cleaning.find_duplicate_keys(prepared, MAINTENANCE_KEY, ci_keys=("equipo",))


def dedup_audit(prepared: DataFrame) -> DataFrame:
    """One row: rows before the purge, rows after it, repeated keys left.

    Rows are counted per key with a grouped count (combined map-side), and
    the per-key counts are summed.  Only keys with a NULL part can still
    repeat after the purge; such groups (NULLs grouped together) count once.
    """
    per_key = prepared.groupBy(*_key_columns()).agg(F.count(F.lit(1)).alias("__copies"))
    null_key = cleaning.any_null([*_BINARY_KEY, "__unit"])
    copies = F.col("__copies")
    return per_key.agg(
        F.coalesce(F.sum(copies), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.when(null_key | (copies == 1), copies).otherwise(0)), F.lit(0))
        .alias("rows_after"),
        F.count_if(null_key & (copies > 1)).alias("duplicate_keys_left"),
    )


def unit_day(prepared: DataFrame, unit: str = DEFAULT_UNIT, day: str | None = None) -> DataFrame:
    """Every row of one unit on one day (default: the unit's latest date)."""
    of_unit = prepared.where(equals_ci("equipo", unit))
    when = F.lit(day).cast("date") if day else of_unit.agg(F.max("fecha")).scalar()
    return of_unit.where(F.col("fecha") == when).select(*PURGED_COLUMNS)


def system_names(purged: DataFrame, fragment: str | None = None) -> DataFrame:
    """Distinct system names before recoding, optionally only those containing ``fragment``."""
    names = purged.select(SYSTEM)
    if fragment is not None:
        names = names.where(contains_ci(SYSTEM, fragment))
    return distinct_ci(names, SYSTEM)


def quality_report(raw: DataFrame, quarantine_location: str | None = None) -> DataFrame:
    """One row of defect counts over the raw log.

    Rows whose date text does not parse are written, raw text kept, to
    ``quarantine_location`` when it is given.  Equal rows are counted first and
    keys from those counts; both combine before their shuffle.
    """
    r = rename(raw).withColumn("fecha_text", F.col("fecha")).withColumn(
        "fecha", parse_date_dmy("fecha"))
    bad_date = F.col("fecha_text").isNotNull() & F.col("fecha").isNull()
    if quarantine_location:
        quarantined = r.where(bad_date).select(
            *[F.col("fecha_text").alias(c) if c == "fecha" else F.col(c) for c in PURGED_COLUMNS])
        quarantined.write.mode("errorifexists").parquet(quarantine_location)
    keyed, key = cleaning.binary_keys(r, MAINTENANCE_KEY, ["equipo"])
    null_key = cleaning.any_null(key)
    n = F.col("n")
    equal = keyed.groupBy(*dict.fromkeys([*key, *PURGED_COLUMNS, "fecha_text"])).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    per_key = equal.groupBy(*key).agg(
        F.sum("n").alias("n"), F.sum(n - 1).alias("exact_copies"), rows_where(bad_date).alias("bad_dates"),
        rows_where(F.col("fecha_text").isNull()).alias("null_dates"), rows_where(F.col(TIME) == 0).alias("zero_time"),
        rows_where(F.col(SYSTEM).isNull()).alias("null_system"))

    def all_of(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return per_key.agg(
        all_of("n").alias("row_count"), all_of("exact_copies"), all_of("bad_dates"), all_of("null_dates"),
        rows_where(null_key).alias("null_key_rows"), rows_where(~null_key & (n > 1)).alias("repeated_key_rows"),
        all_of("zero_time"), all_of("null_system"))


def standard_codes(c: DataFrame) -> DataFrame:
    """C with unit, technician and order class in capitals without outer spaces.

    For systems that compare text exactly, where ``ht1 `` and ``HT1`` would be two units.
    """
    for name in ("equipo", "responsable", "clase_otm"):
        standard = F.upper(F.trim(name))
        c = cleaning.update_where(c, name, standard, F.col(name) != standard)
    return c


# --------------------------------------------------------------------------
# Reports over the cleaned log C
# --------------------------------------------------------------------------

def _with_total(grouped: DataFrame, measure: str, over: Window | None = None,
                name: str = "__total") -> DataFrame:
    """Add ``name``: the sum of ``measure`` over ``over`` (default: all grouped rows).

    The total is a window over the grouped rows, so the input is read once.
    Without a partition key the window runs in one task: use it only where
    the groups are few (vehicle systems, attendance flags), never on one row
    per raw record.
    """
    return grouped.withColumn(name, F.sum(measure).over(over or Window.partitionBy()))


def _share_of_many_groups(grouped: DataFrame, measure: str, scale: int = 2) -> DataFrame:
    """Add ``<measure>`` share of the grand total for a grouped result with many groups.

    The grouped rows are checkpointed to the session's checkpoint folder and
    their grand total is read back as one number, so neither the total nor
    the report recomputes the cleaning job, and no single task ever holds
    all groups.
    """
    storage_root(grouped.sparkSession)
    stored = grouped.checkpoint(eager=True)
    grand = stored.agg(F.sum(measure)).first()[0]
    return stored.withColumn("__share", exact_pct(measure, F.lit(grand).cast("long"), scale))


def unit_count(c: DataFrame) -> DataFrame:
    """Distinct equipment units, ignoring case and accents."""
    return count_distinct_ci(c, "equipo").select(F.col("n").alias("units"))


def date_range(c: DataFrame) -> DataFrame:
    """First date, last date and the days between them."""
    return c.agg(F.min("fecha").alias("first_date"), F.max("fecha").alias("last_date")).select(
        "first_date", "last_date", F.datediff("last_date", "first_date").alias("span_days"))


def order_classes(c: DataFrame) -> DataFrame:
    """Operation rows per work-order class."""
    return group_ci(c, ["clase_otm"], {"operations": rows()})


def system_frequency(c: DataFrame) -> DataFrame:
    """Operations per vehicle system and their share of all rows of C."""
    g = _with_total(group_ci(c, [SYSTEM], {"operations": count(SYSTEM), "__rows": rows()}),
                    "__rows")
    return g.select(SYSTEM, "operations",
                    exact_pct("operations", "__total", 2).alias("operations_pct")
                    ).orderBy(F.desc("operations"), F.asc_nulls_first(SYSTEM))


def time_by_system(c: DataFrame) -> DataFrame:
    """Repair time per vehicle system and its share of all repair time."""
    g = _with_total(group_ci(c, [SYSTEM], {"total_time": total(TIME)}), "total_time")
    return g.select(SYSTEM, "total_time", exact_pct("total_time", "__total", 2).alias("time_pct")
                    ).orderBy(F.desc_nulls_last("time_pct"), F.asc_nulls_first(SYSTEM))


def time_by_unit(c: DataFrame) -> DataFrame:
    """Total and mean repair time per unit, largest total first."""
    g = group_ci(c, ["equipo"], {"total_time": total(TIME), "__n": count(TIME)})
    return g.select("equipo", "total_time", exact_ratio("total_time", "__n", 0).alias("avg_time")
                    ).orderBy(F.desc_nulls_last("total_time"), "equipo")


def _with_period(c: DataFrame) -> DataFrame:
    return c.withColumn("year", F.year("fecha")).withColumn("month", F.month("fecha"))


def time_by_year(c: DataFrame) -> DataFrame:
    """Total repair time per calendar year."""
    return _with_period(c).groupBy("year").agg(F.sum(TIME).alias("total_time"))


def time_by_month(c: DataFrame) -> DataFrame:
    """Total repair time per year and month, busiest first."""
    return (_with_period(c).groupBy("year", "month").agg(F.sum(TIME).alias("total_time"))
            .orderBy(F.desc_nulls_last("total_time"), "year", "month"))


def technician_workload(c: DataFrame) -> DataFrame:
    """Repair time and mean (already rounded) crew size per technician."""
    g = group_ci(c, ["responsable"], {"total_time": total(TIME),
                                      "__crew": total("personal_involucrado"),
                                      "__crew_n": count("personal_involucrado")})
    return g.select("responsable", "total_time",
                    exact_ratio("__crew", "__crew_n", 0).alias("avg_crew")
                    ).orderBy(F.desc_nulls_last("total_time"), F.asc_nulls_first("responsable"))


def busiest_technician(c: DataFrame) -> str | None:
    """The technician with the largest total repair time; ties to the smallest spelling."""
    top = (technician_workload(c)
           .orderBy(F.desc_nulls_last("total_time"), F.asc_nulls_first("responsable"))
           .select("responsable").first())
    return None if top is None else top[0]


def _repeat_rows(c: DataFrame, technician: str | None) -> DataFrame:
    """The technician's rows with their number within each task description.

    Rows are numbered within a day, then moved up by the description's rows of
    earlier days, which a small grouped table holds.  So no task gets more than
    what one person did on one day, however common the description is.
    """
    chosen = c.where(equals_ci("responsable", busiest_technician(c) if technician is None else technician))
    task = ci("glosa").alias("__task")
    per_day = chosen.groupBy(task, F.col("fecha").alias("__day")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("__task").orderBy(F.asc_nulls_first("__day")).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = per_day.select(F.col("__task").alias("__of"), "__day",
                             F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__earlier"))
    key_first = ["equipo", "numero_otm", "operacion"]
    order = [F.asc_nulls_first(k) for k in (*key_first, *[x for x in CLEAN_COLUMNS if x not in key_first])]
    numbered = chosen.select("*", task).withColumn(
        "__of_day", F.row_number().over(Window.partitionBy("__task", "fecha").orderBy(*order)))
    same = F.col("__task").eqNullSafe(F.col("__of")) & F.col("fecha").eqNullSafe(F.col("__day"))
    return numbered.join(earlier, same).withColumn("occurrence", (F.col("__earlier") + F.col("__of_day")).cast("int"))


def technician_repeats(c: DataFrame, technician: str | None = None) -> DataFrame:
    """One technician's jobs numbered within each task description."""
    return _repeat_rows(c, technician).select(
        "fecha", "glosa", "responsable", TIME, "personal_involucrado", "occurrence")


def technician_repeats_full(c: DataFrame, technician: str | None = None) -> DataFrame:
    """As ``technician_repeats`` with every column of C."""
    return _repeat_rows(c, technician).select(*CLEAN_COLUMNS, "occurrence")


def technician_span(c: DataFrame) -> DataFrame:
    """First and last work date per technician and the days between."""
    g = group_ci(c, ["responsable"], {"first_date": smallest("fecha"),
                                      "last_date": largest("fecha")})
    return g.select("responsable", "first_date", "last_date",
                    F.datediff("last_date", "first_date").alias("span_days")
                    ).orderBy(F.desc_nulls_last("span_days"), F.asc_nulls_first("responsable"))


def contract_label(span_days: Column, threshold: int = CONTRACT_THRESHOLD_DAYS) -> Column:
    """'Temporary' up to ``threshold`` days of work, 'Permanent Staff' above, else NULL."""
    return (F.when(span_days <= threshold, F.lit("Temporary"))
            .when(span_days > threshold, F.lit("Permanent Staff")))


def contract_type(c: DataFrame, threshold: int = CONTRACT_THRESHOLD_DAYS) -> DataFrame:
    """``technician_span`` with a contract label from the span."""
    return technician_span(c).withColumn("contract_type",
                                         contract_label(F.col("span_days"), threshold))


def technician_profile(c: DataFrame, threshold: int = CONTRACT_THRESHOLD_DAYS) -> DataFrame:
    """Workload, crew size, work span, contract label and units per technician."""
    g = group_ci(c, ["responsable"], {
        "operations": rows(), "total_time": total(TIME),
        "__crew": total("personal_involucrado"), "__crew_n": count("personal_involucrado"),
        "first_date": smallest("fecha"), "last_date": largest("fecha"),
    }, distinct_ci={"units": "equipo"})
    span = F.datediff("last_date", "first_date")
    return g.select("responsable", "operations", "total_time",
                    exact_ratio("__crew", "__crew_n", 0).alias("avg_crew"),
                    "first_date", "last_date", span.alias("span_days"),
                    contract_label(span, threshold).alias("contract_type"), "units")


def technician_same_day_conflicts(c: DataFrame) -> DataFrame:
    """Technician-days whose rows name more than one unit."""
    dated = c.where(F.col("responsable").isNotNull() & F.col("fecha").isNotNull())
    g = group_ci(dated, ["responsable"], {"operations": rows(), "total_time": total(TIME)},
                 plain_keys=["fecha"], distinct_ci={"units": "equipo"})
    return g.where(F.col("units") > 1).select(
        "responsable", "fecha", "units", "operations", "total_time")


def top_tasks(c: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` task descriptions with the largest share of all repair time.

    The total is taken over all of C before limiting; ties in the rounded
    share go to the smaller description.
    """
    g = group_ci(c, ["glosa"], {"operations": rows(), "total_time": total(TIME)})
    ranked = _share_of_many_groups(g, "total_time").select(
        "glosa", "operations", "total_time", F.col("__share").alias("time_pct"))
    return ranked.orderBy(F.desc_nulls_last("time_pct"), F.asc_nulls_first("glosa")).limit(k)


def unit_month_time(c: DataFrame) -> DataFrame:
    """Repair time per unit and month with the month's share of the unit's total."""
    g = group_ci(_with_period(c), ["equipo"], {"operations": rows(), "total_time": total(TIME)},
                 plain_keys=["year", "month"], keep_ci_keys=True)
    g = _with_total(g, "total_time", Window.partitionBy(ci_key("equipo")))
    return g.select("equipo", "year", "month", "operations", "total_time",
                    exact_pct("total_time", "__total", 2).alias("unit_share_pct"))


def system_time_by_month(c: DataFrame) -> DataFrame:
    """Repair time per system and month with each system's share of the month."""
    g = group_ci(_with_period(c), [SYSTEM], {"total_time": total(TIME)},
                 plain_keys=["year", "month"])
    g = _with_total(g, "total_time", Window.partitionBy("year", "month"))
    return g.select("year", "month", SYSTEM, "total_time",
                    exact_pct("total_time", "__total", 2).alias("month_pct"))


def approx_unit_count(c: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct units (HyperLogLog++, collation-aware hashing), one pass."""
    return c.agg(F.approx_count_distinct(ci("equipo"), rsd).alias("units_estimate"))


def approx_repair_time_quantiles(c: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of repair time per system.

    Systems are first mapped to their canonical spelling (a small, size-checked
    broadcast), so the quantile sketches aggregate with a hash aggregate on a
    plain key.  ``accuracy`` 10 000 keeps the rank error near 0.01 % of n.
    """
    keyed = with_canonical(c.select(SYSTEM, TIME), SYSTEM, "__system")
    g = keyed.groupBy("__system").agg(
        F.min(SYSTEM).alias(SYSTEM), F.count(TIME).alias("n"),
        F.percentile_approx(TIME, [0.5, 0.9], accuracy).alias("__q"))
    return g.where(F.col("n") > 0).select(
        SYSTEM, "n", F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"))


def unit_downtime_gaps(c: DataFrame) -> DataFrame:
    """Days between a unit's consecutive repair dates, with the unit's mean gap.

    The log is first reduced to distinct dates per unit, so a busy unit costs
    one row for each date that it was worked on.
    """
    dated = with_canonical(c.select("equipo", "fecha").where("fecha is not null"), "equipo", "unit")
    days = dated.select(F.col("unit").alias("equipo"), "fecha").distinct()
    unit = Window.partitionBy("equipo")
    gaps = days.withColumn("previous_date", F.lag("fecha").over(unit.orderBy("fecha")))
    all_days = F.datediff(F.max("fecha").over(unit), F.min("fecha").over(unit))
    spans = gaps.withColumn("__days", all_days).withColumn("__gaps", F.count("previous_date").over(unit))
    return spans.select("equipo", "fecha", "previous_date", F.datediff("fecha", "previous_date").alias("gap_days"),
                        exact_mean("__days", "__gaps", 2).alias("avg_gap_days"))


def system_unit_concentration(c: DataFrame) -> DataFrame:
    """The busiest unit of every vehicle system and its share of the system's repair time.

    A high share points to one bad unit, a low one to a fault of the whole
    fleet.  Ties go to the smallest unit code; units without a known time are
    passed over.
    """
    per_unit = group_ci(c, [SYSTEM, "equipo"], {"unit_time": total(TIME)}, keep_ci_keys=True)
    busiest = F.min(F.when(F.col("unit_time").isNotNull(), F.struct((-F.col("unit_time")).alias("less"), "equipo")))
    g = per_unit.groupBy(ci_key(SYSTEM)).agg(
        F.min(SYSTEM).alias(SYSTEM), F.count("equipo").alias("units"), F.sum("unit_time").alias("total_time"),
        busiest.alias("top"))
    top_time = -F.col("top.less")
    return g.select(SYSTEM, "units", "total_time", F.col("top.equipo").alias("top_unit"), top_time.alias("top_time"),
                    exact_pct(top_time, "total_time", 2).alias("top_unit_pct"))


def returns_by_contract(c: DataFrame, days: int = 30) -> DataFrame:
    """How often repairs come back within ``days`` days, per system and contract type.

    A repair comes back when the same system of the same unit is worked on
    again 1 to ``days`` days later, by anybody.  Rows without a technician,
    date or system are not counted.  ``c`` is read several times, so pass a
    stored log.
    """
    keyed = c.select("equipo", SYSTEM, "responsable", "fecha").where(
        F.col("fecha").isNotNull() & F.col(SYSTEM).isNotNull())
    for col, key in (("equipo", "unit"), (SYSTEM, "system"), ("responsable", "technician")):
        keyed = with_canonical(keyed, col, key)
    place = ["unit", "system", "fecha"]
    following = F.lead("fecha").over(Window.partitionBy("unit", "system").orderBy("fecha"))
    # Distinct dates of a unit's system: a short list, however many rows a date has.
    dates = keyed.select(*place).distinct().withColumn(
        "returned", F.coalesce(F.datediff(following, "fecha") <= days, F.lit(False)))
    per_date = keyed.where(F.col("technician").isNotNull()).groupBy(*place, "technician").agg(
        F.min(SYSTEM).alias(SYSTEM), F.count(F.lit(1)).alias("operations"))
    done = per_date.join(dates, place).groupBy("system", "technician").agg(
        F.min(SYSTEM).alias(SYSTEM), F.sum("operations").alias("operations"),
        F.sum(F.when(F.col("returned"), F.col("operations")).otherwise(0)).alias("returned"))
    contracts = contract_type(c).select(ci("responsable").alias("__who"), "contract_type")
    g = done.join(contracts, ci("technician") == F.col("__who")).groupBy("system", "contract_type").agg(
        F.min(SYSTEM).alias(SYSTEM), F.count(F.lit(1)).alias("technicians"), F.sum("operations").alias("operations"),
        F.sum("returned").alias("returned"))
    shown = F.min(SYSTEM).over(Window.partitionBy("system"))
    return g.select(shown.alias(SYSTEM), "contract_type", "technicians", "operations", "returned",
                    exact_pct("returned", "operations", 2).alias("returned_pct"))


def workload_report(c: DataFrame) -> DataFrame:
    """Operations and repair time by unit, month, technician, task, order class and system.

    One long table with a row for each ``member`` of each ``breakdown``; every
    breakdown adds up to the whole log.  Each one scans only its own columns of
    ``c``, so pass a stored log.
    """
    members = {"unit": F.col("equipo"), "month": F.date_format("fecha", "yyyy-MM"), "technician": F.col("responsable"),
               "task": F.col("glosa"), "order_class": F.col("clase_otm"), "system": F.col(SYSTEM)}
    all_time = c.agg(F.sum(TIME)).scalar()
    out = None
    for breakdown, member in members.items():
        g = group_ci(c.select(member.alias("member"), TIME), ["member"], {"operations": rows(), "total_time": total(TIME)})
        part = g.select(F.lit(breakdown).alias("breakdown"), "member", "operations", "total_time")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("time_pct", exact_pct("total_time", all_time, 2))
