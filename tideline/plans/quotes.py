"""Quote facts from the status log and policy versions, and the policies that quotes became."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.relational import match_waterfall
from tideline.plans.events import milestones
from tideline.session import materialize
from tideline.sources.tables import Tables

QUOTE = "Q"
WEB_UPLOAD = "WEBUPLOAD"
UPLOAD_ONLY_LINE = "06"
WRITTEN_STATUSES = ("A", "I")


def quote_days(status_events: DataFrame) -> DataFrame:
    """Quote events before first activation, one row per policy and quote day.

    Channel is WEB when any quote that day was uploaded; the underwriter is
    the last non-upload user of the day (the greater name on a tie).  Line 06 quotes count only for
    policies with an uploaded quote.
    """
    first = milestones(status_events).select("policy_number", "first_active")
    q = status_events.where(F.col("status") == QUOTE).join(first, "policy_number", "left") \
        .where(F.col("first_active").isNull() | (F.col("date_entered") < F.col("first_active")))
    uploaded = q.where(F.col("user_entered") == WEB_UPLOAD).select("policy_number").distinct() \
        .withColumn("_uploaded", F.lit(True))
    q = q.join(uploaded, "policy_number", "left") \
        .where((F.col("line") != UPLOAD_ONLY_LINE) | F.coalesce(F.col("_uploaded"), F.lit(False)))
    staff = F.when(F.col("user_entered") != WEB_UPLOAD, F.col("user_entered"))
    return q.groupBy("policy_number", "line", F.to_date("date_entered").alias("quote_day")).agg(
        F.max(F.col("user_entered") == WEB_UPLOAD).alias("_web"),
        F.max(F.when(staff.isNotNull(), F.struct(F.col("date_entered"), staff.alias("u"))))["u"]
        .alias("underwriter"),
        F.min("effective").alias("effective")) \
        .withColumn("channel", F.when(F.col("_web"), "WEB").otherwise("AGENT")).drop("_web")


def quote_fact_rows(status_events: DataFrame, policy_versions: DataFrame, risk_units: DataFrame,
                    parties: DataFrame) -> DataFrame:
    """One fact row per quote day, vehicle and driver.

    Vehicles and drivers come from the policy's first loaded version.  A driver
    belongs to each vehicle that no flag excludes them from.  A vehicle without
    such a driver has a row without licence, a policy without vehicles one
    without both.
    """
    written = policy_versions.where(F.col("status").isin(*WRITTEN_STATUSES)).select("policy_number").distinct() \
        .withColumn("written", F.lit(True))
    first_run = policy_versions.groupBy("policy_number").agg(F.min("run_date").alias("run_date"))
    vehicles = risk_units.where(F.col("vin").isNotNull()).join(first_run, ["policy_number", "run_date"], "left_semi") \
        .select("policy_number", "vin", "item_seq")
    drivers = parties.where((F.col("name_type") == "DR") & F.col("licence").isNotNull()) \
        .join(first_run, ["policy_number", "run_date"], "left_semi") \
        .select(F.col("policy_number").alias("driver_policy"), "licence", "excluded_units")
    excluded = F.coalesce(F.try_element_at("excluded_units", F.col("item_seq")), F.lit(False))
    insured = vehicles.join(drivers, (F.col("policy_number") == F.col("driver_policy")) & ~excluded, "left") \
        .select("policy_number", "vin", "licence").distinct()
    return quote_days(status_events).join(insured, "policy_number", "left").join(written, "policy_number", "left").select(
        "policy_number", "line", "quote_day", "vin", "licence", "channel", "underwriter", "effective",
        F.coalesce(F.col("written"), F.lit(False)).alias("written"))


def quote_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-day facts per vehicle and driver, with channel, underwriter and written flag."""
    t = Tables(spark, tables_dir)
    return quote_fact_rows(t.status_events, t.policy_versions, t.risk_units, t.parties)


def version_keys(risk_units: DataFrame, parties: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (policy, agency, vehicle) and (policy, agency, licence) of the given versions.

    ``versions`` holds (policy_number, run_date, agency_number) and any tag
    columns, which are carried onto the keys.
    """
    tags = [c for c in versions.columns if c not in ("policy_number", "run_date", "agency_number")]
    vins = risk_units.where(F.col("vin").isNotNull()).select("policy_number", "run_date", "vin") \
        .join(versions, ["policy_number", "run_date"]) \
        .select(*tags, "policy_number", "agency_number", "vin").distinct()
    lics = parties.where((F.col("name_type") == "DR") & F.col("licence").isNotNull()) \
        .select("policy_number", "run_date", "licence") \
        .join(versions, ["policy_number", "run_date"]) \
        .select(*tags, "policy_number", "agency_number", "licence").distinct()
    return vins, lics


# The passes of the quote link, in order: same number issued, then a current
# active policy, then a current cancelled policy sharing a vehicle and a licence.
LINK_PASSES = ("NUMBER", "ACTIVE", "CANCELLED")
TARGET_STATUSES = {"A": 1, "C": 2}


def link_quotes(status_events: DataFrame, policy_versions: DataFrame, risk_units: DataFrame,
                parties: DataFrame) -> DataFrame:
    """Link each quoted policy number to an issued policy in three passes.

    Pass NUMBER: the same number was issued (a version with status A or I).
    Pass ACTIVE, then CANCELLED: another current policy, active then
    cancelled, of the same agency shares a vehicle and a licence with the
    quote's first version.  Vehicles and licences are matched separately and
    the candidate pairs intersected, so no vehicle is paired with every
    driver.  Each pass counts only for quotes no earlier pass linked; ties go
    to the lowest policy number (:func:`match_waterfall`).

    One aggregate finds each policy's first and current version and whether it
    was issued.  The quotes' first versions and the current target versions are
    tagged and read together, so ``risk_units`` and ``parties`` are each
    scanned once for all passes.
    """
    version = ["run_date", "version_id", "agency_number"]
    policies = materialize(policy_versions.groupBy("policy_number").agg(
        F.max(F.col("status").isin(*WRITTEN_STATUSES)).alias("issued"), F.min(F.struct(*version)).alias("first"),
        F.max(F.when(F.col("is_current"), F.struct(*version, "status"))).alias("current")))
    quotes = materialize(status_events.where(F.col("status") == QUOTE).select("policy_number").distinct())
    quoted = policies.join(quotes, "policy_number", "left_semi")
    by_number = quoted.where("issued").select("policy_number", F.col("policy_number").alias("linked_policy"))
    first = quoted.select("policy_number", "first.run_date", "first.agency_number", F.lit(0).alias("_pass"))
    ranks = F.create_map(*[F.lit(x) for kv in TARGET_STATUSES.items() for x in kv])
    targets = policies.where(F.col("current.status").isin(*TARGET_STATUSES)) \
        .select("policy_number", "current.run_date", "current.agency_number", ranks[F.col("current.status")].alias("_pass"))
    vins, lics = map(materialize, version_keys(risk_units, parties, first.unionByName(targets)))

    def pairs(keys: DataFrame, value: str) -> DataFrame:
        q = keys.where(F.col("_pass") == 0).drop("_pass")
        t = keys.where(F.col("_pass") > 0).withColumnRenamed("policy_number", "linked_policy")
        return q.join(t, ["agency_number", value]).select("policy_number", "linked_policy", "_pass").distinct()

    shared = pairs(vins, "vin").join(pairs(lics, "licence"), ["policy_number", "linked_policy", "_pass"],
                                     "left_semi").where(F.col("linked_policy") != F.col("policy_number"))
    candidates = [by_number] + [shared.where(F.col("_pass") == rank).drop("_pass")
                                for rank in sorted(TARGET_STATUSES.values())]
    return match_waterfall(quotes, candidates, "policy_number", "linked_policy", LINK_PASSES)


def quote_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes linked to issued policies by number, then by agency, vehicle and licence."""
    t = Tables(spark, tables_dir)
    return link_quotes(t.status_events, t.policy_versions, t.risk_units, t.parties)
