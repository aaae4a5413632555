"""Enrichment of the reporting tables (policies, units, parties) and the
endorsement parameter slots.

Each enrichment is a chain of ordered updates: later steps may overwrite
earlier ones, and every step joins a per-key summary (one row per key) to
the target, so no step multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import ascii_digits, has_ascii_digit
from tideline.operators.changes import update_from
from tideline.operators.latest import current_policies, earliest_row
from tideline.plans.interface import book_transfers
from tideline.sources.tables import Tables

WEB_UPLOAD = "WEBUPLOAD"
QUOTE = "Q"
COVERED_ROLES = ("NI", "DR")


def policy_enrichment(policy_versions: DataFrame, parties: DataFrame, status_events: DataFrame) -> DataFrame:
    """The current policies with five updates applied in order.

    1. ``points_score``: the highest numeric driver points on the version.
    2. ``account_type``: M (multi-policy) or S (single) from the account number.
    3. ``book_transfer``: the policy moved between agencies.
    4. ``upload_channel``: WEB when the first quote event was an upload, else AGENT.
    5. ``covered_persons``: distinct insureds and drivers on the version.
    """
    cur = current_policies(policy_versions, ["agency_number", "line", "account_number"]).select(
        "policy_number", "run_date", "agency_number", "line", "account_number",
        F.lit(None).cast("int").alias("points_score"), F.lit(None).cast("string").alias("account_type"),
        F.lit(False).alias("book_transfer"), F.lit("AGENT").alias("upload_channel"),
        F.lit(0).cast("long").alias("covered_persons"))
    on_version = parties.join(cur.select("policy_number", "run_date"), ["policy_number", "run_date"], "left_semi")
    scores = on_version.where(F.col("name_type") == "DR").groupBy("policy_number").agg(
        F.max(F.col("points").try_cast("int")).alias("points_score"))
    out = update_from(cur, scores, ["policy_number"], ["points_score"], "keep")
    out = out.withColumn("account_type", F.substring("account_number", 1, 1))
    moved = book_transfers(policy_versions).withColumn("book_transfer", F.lit(True))
    out = update_from(out, moved, ["policy_number"], ["book_transfer"], "keep")
    first_quote = earliest_row(status_events.where(F.col("status") == QUOTE), "policy_number",
                               ["date_entered", "user_entered"], []) \
        .select("policy_number", F.when(F.col("user_entered") == WEB_UPLOAD, "WEB").otherwise("AGENT")
                .alias("upload_channel"))
    out = update_from(out, first_quote, ["policy_number"], ["upload_channel"], "keep")
    persons = on_version.where(F.col("name_type").isin(*COVERED_ROLES)).groupBy("policy_number").agg(
        F.countDistinct("name_type", "name_seq").alias("covered_persons"))
    return update_from(out, persons, ["policy_number"], ["covered_persons"], "keep")


def enrich_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current policies with scores, account type, book transfer, upload channel and covered persons."""
    t = Tables(spark, tables_dir)
    return policy_enrichment(t.policy_versions, t.parties, t.status_events)


# Class codes by line, the third of four levels (unit, policy, line, default).
LINE_CLASSES = {"01": "10", "06": "10", "07": "31", "10": "31", "22": "02", "24": "01", "26": "05",
                "42": "80", "46": "90", "75": "60"}
DEFAULT_CLASS = "99"
PROPERTY_LINES = ("22", "24", "26", "75")
COASTAL_WIND_ZONES = (1, 2, 3, 4)


def item_enrichment(risk_units: DataFrame, coverages: DataFrame) -> DataFrame:
    """Units of each policy's newest run with building, class, loss-cause, territory and deviation.

    * building age from the run year and year built, and its era;
    * class code from four levels: the unit, the policy's lowest unit class,
      the line's default, then 99;
    * cause-of-loss code: WIND for property in coastal wind zones, FIRE for
      other property, COLL for vehicles with collision coverage, else LIAB;
    * territory zero-padded to three unless it holds a letter;
    * rate deviation: the sum of the unit's coverage factors.
    """
    newest = risk_units.groupBy("policy_number").agg(F.max("run_date").alias("run_date"))
    units = risk_units.join(newest, ["policy_number", "run_date"], "left_semi")
    policy_class = units.groupBy("policy_number", "run_date").agg(F.min("rate_class").alias("_policy_class"))
    cov = coverages.join(newest, ["policy_number", "run_date"], "left_semi").groupBy(
        "policy_number", "run_date", "item_seq").agg(
        F.sum(F.col("factor").cast("decimal(12,6)")).alias("rate_deviation"),
        F.max(F.col("cov_code") == "COLL").alias("_has_coll"))
    j = units.join(policy_class, ["policy_number", "run_date"], "left") \
        .join(cov, ["policy_number", "run_date", "item_seq"], "left")
    line_class = F.create_map(*[F.lit(x) for kv in LINE_CLASSES.items() for x in kv])
    age = F.year("run_date") - F.col("year_built")
    era = (F.when(F.col("year_built") < 1950, "PRE1950").when(F.col("year_built") < 1980, "1950-1979")
           .when(F.col("year_built") < 2000, "1980-1999").when(F.col("year_built").isNotNull(), "2000+"))
    prop = F.col("line").isin(*PROPERTY_LINES)
    cause = (F.when(prop & F.col("wind_zone").isin(*COASTAL_WIND_ZONES), "WIND").when(prop, "FIRE")
             .when(F.coalesce(F.col("_has_coll"), F.lit(False)), "COLL").otherwise("LIAB"))
    territory = F.when(F.col("territory").rlike("[A-Za-z]"), F.col("territory")) \
        .otherwise(F.lpad(ascii_digits(F.col("territory")), 3, "0"))
    return j.select(
        "policy_number", "run_date", "item_seq", "line", "vin", age.alias("building_age"), era.alias("building_era"),
        F.coalesce(F.col("rate_class"), F.col("_policy_class"), line_class[F.col("line")], F.lit(DEFAULT_CLASS))
        .alias("class_code"),
        cause.alias("cause_of_loss"), territory.alias("territory"),
        F.coalesce(F.col("rate_deviation"), F.lit(0).cast("decimal(12,6)")).alias("rate_deviation"),
        "total_item_prem")


def enrich_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with building attributes, class code, cause of loss, territory and rate deviation."""
    t = Tables(spark, tables_dir)
    return item_enrichment(t.risk_units, t.coverages)


# Driver steps by points code: clean record, surcharged, forgiven.
DRIVER_STEPS = {"00": 1, "98": 3, "99": 3}
SURCHARGED_STEP = 2
PAYOR = "AP"


def party_enrichment(parties: DataFrame) -> DataFrame:
    """Parties with driver step, occupation, away-at-school, training, tax id and a new-payor flag.

    * driver step: 1 clean (00), 3 forgiven (98, 99), otherwise 2;
    * occupation: an extra name line without digits on a driver;
    * away at school: a driver whose zip region (first three digits) differs
      from the insured's on the same version, standing for a distance over 100;
    * training: a driver not deferred;
    * tax id: the digits of the payor's loan number;
    * new payor: an alternate payor not on the policy's previous run date.
    """
    steps = F.create_map(*[F.lit(x) for kv in DRIVER_STEPS.items() for x in kv])
    driver = F.col("name_type") == "DR"
    insured_zip = parties.where(F.col("name_type") == "NI").groupBy("policy_number", "run_date").agg(
        F.min(F.substring(ascii_digits(F.col("zip1")), 1, 3)).alias("_home_region"))
    p = parties.join(insured_zip, ["policy_number", "run_date"], "left")
    region = F.substring(ascii_digits(F.col("zip1")), 1, 3)
    payors = parties.where(F.col("name_type") == PAYOR).select("policy_number", "run_date", "name").distinct()
    w = Window.partitionBy("policy_number", "name").orderBy("run_date")
    first_seen = payors.select("policy_number", "run_date", "name",
                               F.lag("run_date").over(w).isNull().alias("_first_run"))
    days = parties.select("policy_number", "run_date").distinct()
    dw = Window.partitionBy("policy_number").orderBy("run_date")
    prev_day = days.select("policy_number", "run_date", F.lag("run_date").over(dw).alias("_prev_run"))
    payor_flag = first_seen.join(prev_day, ["policy_number", "run_date"]) \
        .select("policy_number", "run_date", "name",
                (F.col("_first_run") & F.col("_prev_run").isNotNull()).alias("new_payor"))
    out = p.join(payor_flag, ["policy_number", "run_date", "name"], "left")
    return out.select(
        "policy_number", "run_date", "name_type", "name_seq", "name",
        F.when(driver, F.coalesce(steps[F.col("points")], F.lit(SURCHARGED_STEP))).alias("driver_step"),
        F.when(driver & ~F.coalesce(has_ascii_digit(F.col("name_addr")), F.lit(True)), F.col("name_addr"))
        .alias("occupation"),
        F.when(driver, F.coalesce(region != F.col("_home_region"), F.lit(False))).alias("away_at_school"),
        F.when(driver, F.coalesce(F.col("deferred") != "Y", F.lit(True))).alias("training"),
        F.when(F.col("name_type") == PAYOR, F.when(ascii_digits(F.col("loan_num")) != "",
                                                   ascii_digits(F.col("loan_num")))).alias("tax_id"),
        F.coalesce(F.col("new_payor"), F.lit(False)).alias("new_payor"))


def enrich_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties with driver step, occupation, away-at-school, training, tax id and new payors."""
    return party_enrichment(Tables(spark, tables_dir).parties)


def new_payroll_payers(parties: DataFrame) -> DataFrame:
    """The alternate payors that appear on a policy for the first time after its first run."""
    return party_enrichment(parties).where("new_payor").select("policy_number", "run_date", "name")


def _slots(*values: Column) -> Column:
    padded = list(values) + [F.lit(None).cast("string")] * (5 - len(values))
    return F.struct(*[v.cast("string").alias(f"parm{i + 1}") for i, v in enumerate(padded)])


def endorsement_rules() -> dict[str, Column]:
    """Per coverage code, the five parameter slots (a struct) from the unit's details.

    The shapes: copy a value, divide by 100, NULL under a condition, split a flag, count parties, spread a date
    over two slots, and pass through the first detail row.
    """
    limit = F.col("cov_limit")
    return {
        "BI": _slots(limit, F.col("limit_excess")),
        "PD": _slots(limit),
        "UM": _slots(limit, F.when(F.col("excess_switch") == "Y", F.col("limit_excess"))),
        "MED": _slots((limit / 100).cast("decimal(18,2)")),
        "COLL": _slots(F.col("cov_prem"), F.col("rate_class")),
        "COMP": _slots(F.col("cov_prem"), F.col("rate_class")),
        "LIAB": _slots(limit, F.col("drivers")),
        "PERS": _slots(F.col("drivers"), F.col("insureds")),
        "DWEL": _slots(limit, F.col("year_built"), F.col("wind_zone")),
        "PRFD": _slots(limit, F.col("cov_prem")),
        "WIND": _slots(F.col("wind_zone"), F.when(F.col("wind_zone").isNotNull(), F.col("territory"))),
        "ENDT": _slots(F.substring(F.col("end_num"), 1, 1), F.substring(F.col("end_num"), 2, 2)),
        "100": _slots(F.date_format("run_date", "yyMM"), F.date_format("run_date", "dd")),
        "990": _slots(F.col("first_end_num")),
    }


def endorsement_slots(coverages: DataFrame, parties: DataFrame, risk_units: DataFrame) -> DataFrame:
    """Five parameter slots per policy, run, unit and coverage code; unknown codes give no row."""
    counts = parties.groupBy("policy_number", "run_date").agg(
        F.count_if(F.col("name_type") == "DR").alias("drivers"),
        F.count_if(F.col("name_type") == "NI").alias("insureds"))
    # A unit repeated on one run takes its smallest attributes, so reruns agree.
    units = earliest_row(risk_units, ["policy_number", "run_date", "item_seq"],
                         ["rate_class", "territory", "wind_zone", "year_built"], [])
    first_end = coverages.where(F.col("end_num").isNotNull()).groupBy("policy_number", "run_date", "item_seq") \
        .agg(F.min("end_num").alias("first_end_num"))
    rules = endorsement_rules()
    cov = coverages.where(F.col("cov_code").isin(*rules))
    j = (cov.join(units, ["policy_number", "run_date", "item_seq"], "left")
         .join(counts, ["policy_number", "run_date"], "left")
         .join(first_end, ["policy_number", "run_date", "item_seq"], "left"))
    slot = None
    for code, value in rules.items():
        slot = F.when(F.col("cov_code") == code, value) if slot is None else slot.when(F.col("cov_code") == code, value)
    return j.select("policy_number", "run_date", "item_seq", "cov_code", slot.alias("p")).select(
        "policy_number", "run_date", "item_seq", "cov_code", "p.*")


def endorsement_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five endorsement parameter slots per policy unit and coverage code."""
    t = Tables(spark, tables_dir)
    return endorsement_slots(t.coverages, t.parties, t.risk_units)
