"""The scalar helpers and one table function as SQL functions of the session.

Analysts query the warehouse in SQL, so the check digit, the numeric-text
test and the leap-year flag are registered as temporary SQL functions.
They are SQL expressions (``RETURN ...``), not Python, so Catalyst inlines
them into generated code.  ``offered_coverages`` is a SQL table function
over the coverage catalog, used with ``LATERAL`` once per policy row;
Catalyst turns that into an equi-join on line and company, so the catalog
is not scanned once per policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Scalar SQL functions: name -> definition after ``CREATE OR REPLACE TEMPORARY FUNCTION``.
SCALAR_FUNCTIONS = {
    # Weights 1, 2, 1, 2, ... from the left, products summed as they are;
    # the digit is (10 - sum mod 10) mod 10; NULL unless all ASCII digits.
    "check_digit": """check_digit(digits STRING) RETURNS INT
        RETURN CASE WHEN digits RLIKE '^[0-9]+$' THEN
          pmod(10 - pmod(aggregate(sequence(1, length(digits)), 0,
                                   (acc, i) -> acc + CAST(substr(digits, i, 1) AS INT) * (2 - pmod(i, 2))), 10), 10)
        END""",
    # 1 when the trimmed text is a plain decimal number (no exponent, NaN or
    # type suffix); NULL passes as 1.
    "is_number": """is_number(text STRING) RETURNS INT
        RETURN CASE WHEN text IS NULL THEN 1
                    WHEN trim(text) RLIKE '^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$' THEN 1
                    ELSE 0 END""",
    "is_leap_year": """is_leap_year(y INT) RETURNS BOOLEAN
        RETURN (pmod(y, 4) = 0 AND pmod(y, 100) <> 0) OR pmod(y, 400) = 0""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the scalar helpers as temporary SQL functions; returns their names."""
    for definition in SCALAR_FUNCTIONS.values():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return list(SCALAR_FUNCTIONS)


# Any-state marker in the catalog's state column.
ANY_STATE = "XX"


def register_offered_coverages(spark: SparkSession, catalog: DataFrame,
                               view: str = "coverage_catalog_v") -> str:
    """Register ``offered_coverages(state, line, company, on_date)`` over ``catalog``.

    The table function returns the catalog codes offered for that state (or
    any state, ``XX``), line and company on that date (NULL expiration is
    open-ended).  ``catalog`` becomes the temporary view ``view``.
    """
    catalog.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION offered_coverages(
            st STRING, ln STRING, co STRING, on_date DATE)
        RETURNS TABLE (code STRING, description STRING)
        RETURN SELECT code, description FROM {view}
               WHERE line = offered_coverages.ln AND company = offered_coverages.co
                 AND (state = offered_coverages.st OR state = '{ANY_STATE}')
                 AND effective <= offered_coverages.on_date
                 AND (expiration IS NULL OR offered_coverages.on_date <= expiration)""")
    return "offered_coverages"


def offered_by_lateral(spark: SparkSession, policies: DataFrame, catalog: DataFrame,
                       view_prefix: str = "lateral") -> DataFrame:
    """Distinct (policy_number, code) of ``policies`` through ``LATERAL offered_coverages``.

    ``policies`` carries policy_number, state, line, company and effective.
    """
    register_offered_coverages(spark, catalog, f"{view_prefix}_catalog")
    policies.createOrReplaceTempView(f"{view_prefix}_policies")
    return spark.sql(f"""
        SELECT DISTINCT p.policy_number, o.code
        FROM {view_prefix}_policies p,
             LATERAL offered_coverages(p.state, p.line, p.company, p.effective) o""")
