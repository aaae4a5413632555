"""Claim jobs: the policy version at the loss, claims within terms, accident
forgiveness, and the vehicle-driver key registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.history import register_keys as register_new_keys
from tideline.operators.latest import current_policies, latest_row
from tideline.operators.relational import join_interval
from tideline.plans.policy import DEFAULT_AS_OF
from tideline.session import materialize
from tideline.sources.tables import Tables, path_exists


def version_at_loss(claims: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Each claim with the newest policy version loaded strictly before its loss date."""
    probes = claims.select("claim_number", "policy_number", "loss_date")
    hist = policy_versions.select("policy_number", "run_date", "version_id")
    j = asof_join(probes, hist, "policy_number", "loss_date", "run_date",
                  carry=["version_id", "run_date"], tie_order=["version_id"], strict=True)
    return j.select("claim_number", "version_id", "run_date")


def policy_version_at_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach to each claim the newest policy version loaded before its loss date."""
    t = Tables(spark, tables_dir)
    return version_at_loss(t.claims, t.policy_versions)


def policy_terms(policy_versions: DataFrame) -> DataFrame:
    """Distinct (policy, effective, expiration) terms of the policy history."""
    return policy_versions.select("policy_number", "effective", "expiration").distinct()


def terms_of_claims(claims: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Each claim with every term of its policy containing the loss date (inclusive).

    A policy has few terms, so the equi-join on the policy with a range
    residual stays close to its output size.
    """
    terms = policy_terms(policy_versions).select(
        "policy_number", F.col("effective").alias("term_effective"),
        F.col("expiration").alias("term_expiration")).where("term_expiration is not null")
    return join_interval(claims.select("claim_number", "policy_number", "loss_date"), terms, ["policy_number"], "loss_date",
                         "term_effective", "term_expiration", "left").select("claim_number", "term_effective", "term_expiration")


def claims_in_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each claim to the policy terms containing its loss date, keeping unmatched claims."""
    t = Tables(spark, tables_dir)
    return terms_of_claims(t.claims, t.policy_versions)


AT_FAULT_SURCHARGE = "41"
FORGIVENESS_LINE = "06"
LOOK_BACK_MONTHS = 84
FORGIVABLE_POINTS = ("98", "99")
COLLISION, COMPREHENSIVE = "COLL", "COMP"


def forgiveness(claims: DataFrame, policy_versions: DataFrame, risk_units: DataFrame,
                parties: DataFrame, coverages: DataFrame, as_of: dt.date) -> DataFrame:
    """Accident-forgiveness verdict per at-fault claim.

    The version is the newest line-06 run before the loss, in the term that
    holds the loss, no older than the first of the month 84 months before
    ``as_of``'s month, and not changed on its expiry date.  The verdict is Y
    when that version lists the claim's vehicle, the claim's driver is neither
    deferred nor excluded from that vehicle and has points 98 or 99, and the
    vehicle carries collision and exactly one comprehensive coverage.
    """
    c = claims.where((F.col("surcharge_type") == AT_FAULT_SURCHARGE) & F.col("loss_date").isNotNull()
                     & F.col("vin").isNotNull() & F.col("licence").isNotNull()) \
        .select("claim_number", "policy_number", "loss_date", "vin", "licence")
    floor = F.add_months(F.trunc(F.lit(as_of), "month"), -LOOK_BACK_MONTHS)
    v = policy_versions.where((F.col("line") == FORGIVENESS_LINE) & (F.col("run_date") >= floor)
                              & (F.col("change_date").isNull()
                                 | (F.col("change_date") != F.col("expiration")))) \
        .select("policy_number", "run_date", "version_id", "effective", "expiration")
    # Pair each claim with the term holding its loss first, then with that term's versions only.
    terms = policy_terms(v)
    ct = c.join(terms, (c["policy_number"] == terms["policy_number"])
                & (terms["effective"] <= c["loss_date"]) & (c["loss_date"] < terms["expiration"])) \
        .select(c["claim_number"], c["loss_date"], terms["policy_number"], terms["effective"], terms["expiration"])
    pairs = ct.join(v, ["policy_number", "effective", "expiration"]).where(F.col("run_date") < F.col("loss_date"))
    ver = latest_row(pairs, "claim_number", ["run_date", "version_id"], []) \
        .select("claim_number", F.col("run_date").alias("version_run_date"))
    cv = c.join(ver, "claim_number")
    units = risk_units.select("policy_number", F.col("run_date").alias("version_run_date"), "vin", "item_seq")
    drivers = parties.where(F.col("name_type") == "DR").select(
        "policy_number", F.col("run_date").alias("version_run_date"), "licence", "deferred", "points",
        "excluded_units")
    cov = coverages.groupBy("policy_number", F.col("run_date").alias("version_run_date"), "item_seq").agg(
        F.count_if(F.col("cov_code") == COLLISION).alias("coll"),
        F.count_if(F.col("cov_code") == COMPREHENSIVE).alias("comp"))
    cu = cv.join(units, ["policy_number", "version_run_date", "vin"])
    cud = cu.join(drivers, ["policy_number", "version_run_date", "licence"])
    full = cud.join(cov, ["policy_number", "version_run_date", "item_seq"], "left")
    ok = (F.coalesce(F.col("deferred") != "Y", F.lit(True))
          & F.col("points").isin(*FORGIVABLE_POINTS)
          & ~F.coalesce(F.try_element_at("excluded_units", F.col("item_seq")), F.lit(False))
          & (F.coalesce(F.col("coll"), F.lit(0)) >= 1) & (F.coalesce(F.col("comp"), F.lit(0)) == 1))
    verdicts = full.groupBy("claim_number").agg(F.max(F.coalesce(ok, F.lit(False))).alias("_ok"))
    return (c.join(ver, "claim_number", "left").join(verdicts, "claim_number", "left")
            .select("claim_number", "policy_number", "version_run_date",
                    F.when(F.coalesce(F.col("_ok"), F.lit(False)), "Y").otherwise("N").alias("eligible")))


def accident_forgiveness(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accident-forgiveness verdict for every at-fault claim."""
    t = Tables(spark, tables_dir)
    return forgiveness(t.claims, t.policy_versions, t.risk_units, t.parties, t.coverages, as_of)


KEY_COLUMNS = ["agency_number", "vin", "licence"]


def claim_triples(claims: DataFrame, policy_versions: DataFrame) -> DataFrame:
    """Distinct (agency, vehicle, licence) triples of claims; triples with a NULL are skipped."""
    agency = current_policies(policy_versions, ["agency_number"]).select("policy_number", "agency_number")
    return (claims.select("policy_number", "vin", "licence").join(agency, "policy_number")
            .select(*KEY_COLUMNS).dropna().distinct())


def register_keys(triples: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """New registry rows: unseen triples keyed after the registry's maximum, in triple order."""
    return register_new_keys(triples, registry, KEY_COLUMNS, "key_id")


def vehicle_driver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys for every agency, vehicle and licence triple of the claims, from an empty registry."""
    t = Tables(spark, tables_dir)
    return register_keys(claim_triples(t.claims, t.policy_versions))


def append_keys(spark: SparkSession, tables_dir: str, registry_path: str) -> int:
    """Append unseen triples to the key registry at ``registry_path``; returns how many."""
    t = Tables(spark, tables_dir)
    registry = spark.read.parquet(registry_path) if path_exists(spark, registry_path) else None
    # The new keys are computed from the registry itself, so they are
    # materialized in the shared checkpoint folder before appending to it.
    new = materialize(register_keys(claim_triples(t.claims, t.policy_versions), registry))
    rows = new.count()
    new.write.mode("append").parquet(registry_path)
    return rows
