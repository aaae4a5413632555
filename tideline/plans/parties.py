"""Party jobs: who receives the bill, party numbering, name cleanup, address changes.

Parties are read at the policy's current run date unless stated otherwise.
"First of a role" means lowest ``name_seq``, then name, then street (NULL
streets last); it is computed as a partially aggregated ``min`` of a struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import ascii_digits, has_ascii_digit, nvl_space, squeeze_upper
from tideline.operators.latest import current_policies
from tideline.operators.relational import number_within_group
from tideline.sources.tables import Tables

INSURED, MORTGAGEE, PAYOR, DRIVER = "NI", "MT", "AP", "DR"
ADDRESS_FIELDS = ["name", "street", "city", "state", "zip1"]


def _first_of(role: str) -> F.Column:
    """The first party of ``role`` as a struct, for use inside ``min``."""
    return F.when(F.col("name_type") == role,
                  F.struct(F.col("name_seq").alias("seq"), F.col("name").alias("n"),
                           F.col("street").isNull().alias("street_missing"),
                           *[F.col(c) for c in ADDRESS_FIELDS]))


def first_parties(parties: DataFrame, roles=(INSURED, MORTGAGEE, PAYOR)) -> DataFrame:
    """Per (policy, run date): the first party of each role as struct columns."""
    sub = parties.where(F.col("name_type").isin(*roles))
    return sub.groupBy("policy_number", "run_date").agg(
        *[F.min(_first_of(r)).alias(r) for r in roles])


def addressees(policy_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """Each policy's bill addressee.

    Bill-to M picks the first mortgagee, P the first alternate payor, anything
    else the first insured.  Each address field falls back to the insured's
    when the chosen party's is NULL or no such party exists.
    """
    cur = current_policies(policy_versions, ["bill_to"])
    firsts = first_parties(parties)
    j = cur.join(firsts, ["policy_number", "run_date"], "left")
    chosen = (F.when(F.col("bill_to") == "M", F.col(MORTGAGEE))
              .when(F.col("bill_to") == "P", F.col(PAYOR))
              .otherwise(F.col(INSURED)))
    j = j.withColumn("_chosen", chosen)
    role = (F.when(F.col("_chosen").isNull(), F.lit(INSURED))
            .when(F.col("bill_to") == "M", F.lit(MORTGAGEE))
            .when(F.col("bill_to") == "P", F.lit(PAYOR))
            .otherwise(F.lit(INSURED)))
    fields = [F.coalesce(F.col(f"_chosen.{c}"), F.col(f"{INSURED}.{c}")).alias(c) for c in ADDRESS_FIELDS]
    return j.select("policy_number", role.alias("role"), *fields)


def bill_addressee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who receives each policy's bill, falling back field by field to the insured."""
    t = Tables(spark, tables_dir)
    return addressees(t.policy_versions, t.parties)


PARTY_ORDER = ["name_type", "name_seq", "name", "street", "city", "zip1", "licence"]


def numbered_parties(policy_versions: DataFrame, parties: DataFrame) -> DataFrame:
    """The parties of each policy's current version numbered 1, 2, ... in a stable order.

    The window holds one policy version's parties, a set bounded by the
    policy itself rather than by the size of the table.
    """
    cur = current_policies(policy_versions, []).select("policy_number", "run_date")
    p = parties.join(cur, ["policy_number", "run_date"], "left_semi").distinct()
    return number_within_group(p, ["policy_number"], [F.col(c).asc_nulls_first() for c in PARTY_ORDER], "party_no") \
        .select("policy_number", "party_no", "name_type", "name_seq", "name")


def party_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the parties on each policy's current version."""
    t = Tables(spark, tables_dir)
    return numbered_parties(t.policy_versions, t.parties)


def clean_names(parties: DataFrame) -> DataFrame:
    """Standardized name, digits-only zip and a digit flag for the extra name line."""
    digits = F.concat(F.coalesce(ascii_digits(F.col("zip1")), F.lit("")),
                      F.coalesce(ascii_digits(F.col("zip2")), F.lit("")))
    return parties.select(
        "policy_number", "run_date", "name_type", "name_seq",
        squeeze_upper(F.col("name")).alias("clean_name"),
        F.when(digits != "", digits).alias("zip"),
        has_ascii_digit(F.col("name_addr")).alias("addr_has_digit"))


def party_name_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize party names and zip codes; flag extra lines holding a digit."""
    return clean_names(Tables(spark, tables_dir).parties)


ADDRESS_PARTS = ["name_addr", "street", "city", "state", "zip1"]


def address_comparison(parties: DataFrame) -> DataFrame:
    """Whether each party's address set equals the one on the previous run date.

    Addresses of one party on one run date form a small sorted set; the
    window runs per party over its run dates.
    """
    addr = F.struct(*[nvl_space(F.col(c)).alias(c) for c in ADDRESS_PARTS])
    keys = ["policy_number", "name_type", "name_seq"]
    sets = parties.groupBy(*keys, "run_date").agg(F.array_sort(F.collect_set(addr)).alias("addresses"))
    w = Window.partitionBy(*keys).orderBy("run_date")
    prev = sets.select(*keys, "run_date", "addresses",
                       F.lag("run_date").over(w).alias("previous_run_date"),
                       F.lag("addresses").over(w).alias("_prev"))
    return prev.where(F.col("previous_run_date").isNotNull()).select(
        *keys, "run_date", "previous_run_date",
        F.when(F.col("addresses") == F.col("_prev"), 1).otherwise(0).cast("int").alias("same"))


def address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a party's address equals its address on the previous run date, else 0."""
    return address_comparison(Tables(spark, tables_dir).parties)
