"""Where hospital beds and staff fall short, and what events do to demand.

All reports take ``services_weekly``, one row per week and service.  Text keys
match ignoring case and accents.  The table has a row for every service and week
at most, so windows over all of it are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.numeric import exact_ratio
from opsframe.functions.text import ci, equals_ci
from opsframe.operators.canonical import with_canonical
from opsframe.plans.hospital import service_week_occupancy
from opsframe.session import storage_root

MEASURES = ("patients_request", "patients_refused", "staff_morale")


def bed_transfer(sw: DataFrame) -> DataFrame:
    """Beds to move between services, once for all weeks, so that the fewest patients are turned away.

    A service gives at most the beds that it has in every week.  One more bed in
    a service saves a patient in each week that still turns some away, and never
    more than the bed before it.  So the best beds to have are simply those that
    save most, and at equal worth a bed stays where it is.
    """
    storage_root(sw.sparkSession)
    weeks = with_canonical(sw.distinct().where("available_beds is not null and patients_request is not null"), "service", "shown")
    short = weeks.select("shown", (F.col("patients_request") - F.col("available_beds")).alias("short"), "available_beds")
    services = short.groupBy("shown").agg(
        F.greatest(F.min("available_beds"), F.lit(0)).alias("spare"), F.greatest(F.max("short"), F.lit(0)).alias("most"),
        F.collect_list("short").alias("short")).checkpoint()
    # Beds by their number: 0 is the last one that the service has now, 1 the first that it could receive.
    beds = services.where("spare + most > 0").select("shown", "short", F.explode(F.sequence(1 - F.col("spare"), "most")).alias("bed"))
    worth = F.size(F.filter("short", lambda s: s >= F.col("bed")))
    order = Window.orderBy(F.desc("worth"), F.col("bed") > 0, "shown", "bed")
    chosen = beds.select("shown", worth.alias("worth"), "bed").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= services.agg(F.sum("spare")).scalar()).groupBy("shown").agg(F.count(F.lit(1)).alias("has"))
    moved = services.join(chosen, "shown", "left").withColumn(
        "beds_moved", (F.coalesce("has", F.lit(0)) - F.col("spare")).cast("int"))

    def refused(beds):
        return F.aggregate("short", F.lit(0).cast("bigint"), lambda a, s: a + F.greatest(s - beds, F.lit(0)))

    after = moved.select(F.col("shown").alias("service"), "beds_moved", refused(F.lit(0)).alias("refused_now"),
                         refused(F.col("beds_moved")).alias("refused_after"))
    return after.withColumn("total_after", F.sum("refused_after").over(Window.partitionBy()))


def event_effect(sw: DataFrame, draws: int = 2000, seed: int = 11) -> DataFrame:
    """Demand, refusals and morale in weeks with an event against the same service's quiet weeks.

    The interval holds 95% of the effects found when the weeks are drawn anew
    ``draws`` times, each bringing all of its services.  An effect is kept as
    sums over services, so a draw only weighs them.
    """
    spark = sw.sparkSession
    storage_root(spark)
    keyed = with_canonical(with_canonical(sw.distinct(), "service", "place"), "event", "what").where("what is not null")
    kept = keyed.select("week", "place", "what", equals_ci("what", "none").alias("quiet"), *MEASURES).checkpoint()
    weeks = sw.select("week").distinct().withColumn("number", F.row_number().over(Window.orderBy("week")) - 1).checkpoint()
    n = weeks.count()
    drawn = spark.range(draws * n).select(
        (F.floor(F.col("id") / n) + 1).alias("draw"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(n, 1))).alias("number")).groupBy(
        "draw", "number").agg(F.count(F.lit(1)).alias("times"))
    # Draw 0 is the table as it is.
    times = drawn.unionByName(weeks.select(F.lit(0).cast("bigint").alias("draw"), F.col("number").cast("bigint"), F.lit(1).cast("bigint").alias("times")))
    long = kept.select("week", "place", "what", "quiet", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")).select("week", "place", "what", "quiet", "m.*")
    weighed = times.join(weeks, "number").join(long, "week").groupBy("draw", "measure", "place", "what", "quiet").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("times"))).alias("n"), F.sum(F.col("times") * F.col("value")).alias("total"))
    same = Window.partitionBy("draw", "measure", "place")
    usual = F.try_divide(F.sum(F.when(F.col("quiet"), F.col("total"))).over(same), F.sum(F.when(F.col("quiet"), F.col("n"))).over(same))
    counted = weighed.withColumn("usual", usual).where("not quiet").withColumn("n", F.when(F.col("usual").isNotNull(), F.col("n")))
    effects = counted.groupBy("draw", "measure", "what").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("service_weeks"), F.try_divide(
        F.sum(F.when(F.col("n").isNotNull(), F.col("total") - F.col("n") * F.col("usual"))), F.sum("n")).alias("effect"))
    anew = F.when(F.col("draw") > 0, F.col("effect"))
    points = F.percentile(anew, F.array(F.lit(0.025), F.lit(0.975)))
    return effects.groupBy("what", "measure").agg(
        F.max(F.when(F.col("draw") == 0, F.col("service_weeks"))).alias("service_weeks"),
        F.round(F.max(F.when(F.col("draw") == 0, F.col("effect"))), 4).alias("effect"), points.alias("points")).select(
        F.col("what").alias("event"), "measure", "service_weeks", "effect", F.get("points", F.lit(0)).alias("effect_low"),
        F.get("points", F.lit(1)).alias("effect_high"))


def staff_cover(p: DataFrame, sw: DataFrame, ss: DataFrame) -> DataFrame:
    """Staff present against patients in house, per service and week, beside bed occupancy.

    Full beds with enough staff point to a lack of beds, many patients for each
    employee to a lack of staff.  The schedule's weeks hold for every year.
    """
    shifts = ss.where(F.col("service").isNotNull()).groupBy("service", "week", "staff_id").agg(F.max("present").alias("present"))
    per_person = shifts.groupBy(ci("service").alias("__of"), F.col("week").alias("__week"), "staff_id").agg(F.max("present").alias("present"))
    staff = per_person.groupBy("__of", "__week").agg(
        F.count(F.lit(1)).alias("staff_scheduled"), F.when(F.count("present") > 0, F.count_if(F.col("present") == 1)).alias("staff_present"))
    occupied = service_week_occupancy(p, sw)
    joined = occupied.join(staff, (ci("service") == F.col("__of")) & (F.col("week") == F.col("__week")), "left")
    last_day = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    days = F.least(F.lit(7), last_day - 7 * (F.col("week") - 1))
    return joined.select(
        "service", "year", "week", "patient_days", "available_beds", "occupancy_pct",
        F.coalesce("staff_scheduled", F.lit(0)).alias("staff_scheduled"), "staff_present",
        exact_ratio("patient_days", days * F.col("staff_present"), 2).alias("patients_per_staff"))
