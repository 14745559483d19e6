"""What keeps work orders from being closed, and which of their documents are out of date.

Findings on a serial (open buyoffs, missing items, bad values, ...) are gathered in one long
table of ids and counted in a single aggregation, so neither repeated rows nor several
findings of a kind multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import semi_join
from strata.operators.ordering import union_all
from strata.plans.work_orders import RECORD_SECTIONS, render_xml, sections
from strata.session import reliable_checkpoint, table, work_dir
from strata.sinks.files import write_documents

#: Operations in these states need no more work.
FINISHED = ("COMPLETE", "SKIPPED")
ACCEPTED = "ACCEPT"
SERIAL = ("order_id", "serial_no")
#: A typed value that is a number: an optional sign, digits, at most one decimal point.
_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
_CLOSURE_COUNTS = ("open_operations", "open_buyoffs", "missing_items", "missing_values",
                   "bad_values")


def _required(flag: str = "optional_flag") -> Column:
    return ~F.col(flag).eqNullSafe("Y")


def _section(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("section") == name)


def open_buyoffs(serials: DataFrame, section_rows: DataFrame) -> DataFrame:
    """Required buyoffs of each serial whose latest sign-off isn't an acceptance, or is missing.

    Of several sign-offs at the latest time the greatest status counts. Sign-offs are reduced
    to one row per serial and buyoff before they are joined.
    """
    required = (_section(section_rows, "buyoffs").where(F.col("buyoff_id").isNotNull() & _required())
                .select("order_id", "buyoff_id", "oper_no", "buyoff_type").distinct())
    signed = (_section(section_rows, "signoffs")
              .where("buyoff_id IS NOT NULL AND time_stamp IS NOT NULL AND buyoff_status IS NOT NULL")
              .groupBy("order_id", F.col("serial_id").alias("serial_no"), "buyoff_id")
              .agg(F.max(F.struct("time_stamp", "buyoff_status")).alias("last")))
    return (serials.select(*SERIAL).distinct().join(required, "order_id")
            .join(signed, [*SERIAL, "buyoff_id"], "left")
            .where(~F.col("last.buyoff_status").eqNullSafe(ACCEPTED))
            .select(*SERIAL, "buyoff_id", "oper_no", "buyoff_type",
                    F.col("last.buyoff_status").alias("last_status"),
                    F.col("last.time_stamp").alias("last_signed")))


def judged_values(specs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measurements with a value, joined with the limits of their data collection, and ``verdict``.

    The verdict is 'unreadable' for text that isn't a number, 'low' or 'high' for a number
    beyond a limit, and null for a good value.
    """
    limits = specs.select("dat_col_id", "dat_col_title", "lower_limit", "upper_limit").distinct()
    text = F.regexp_extract("dcvalue", _NUMBER, 1)
    number = text.try_cast("double")
    verdict = (F.when(text == "", "unreadable").when(number < F.col("lower_limit"), "low")
               .when(number > F.col("upper_limit"), "high"))
    return (measurements.where("dcvalue IS NOT NULL")
            .select("order_id", "serial_id", "dat_col_id", "dcvalue", "time_stamp")
            .join(limits, "dat_col_id").withColumn("verdict", verdict))


def limit_violations(specs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measured values that are too low, too high or not a number, each listed once."""
    return judged_values(specs, measurements).where("verdict IS NOT NULL").select(
        "order_id", "serial_id", "dat_col_id", "dat_col_title", "dcvalue", "lower_limit",
        "upper_limit", "time_stamp", "verdict").distinct()


def closure_check(serials: DataFrame, operations: DataFrame, section_rows: DataFrame,
                  specs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per serial, how many findings of each kind keep it from being closed; 0 of all: ``closable``.

    A value counts as bad if the latest one of its data collection is; a good value mends an
    earlier bad one.
    """
    units = serials.select(*SERIAL).distinct()

    def found(kind: str, rows: DataFrame, id_column: str) -> DataFrame:
        return rows.select(*SERIAL, F.lit(kind).alias("kind"), F.col(id_column).alias("id"))

    def of_serials(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select("order_id", F.col("serial_id").alias("serial_no"), *columns)

    unfinished = operations.where(~F.coalesce(F.col("oper_status").isin(*FINISHED), F.lit(False)))
    planned = _section(section_rows, "parts").where(_required()) \
        .select("order_id", "step_key", "part_no", "plnd_item_id").distinct()
    installed = of_serials(_section(section_rows, "installed_items"), "step_key", "part_no")
    measured = of_serials(measurements.where("dcvalue IS NOT NULL"), "dat_col_id")
    latest = (of_serials(judged_values(specs, measurements), "dat_col_id", "time_stamp", "verdict")
              .groupBy(*SERIAL, "dat_col_id")
              .agg(F.max(F.struct("time_stamp", F.col("verdict").isNotNull().alias("bad")))
                   .alias("last")).where("last.bad"))
    findings = union_all([
        found("none", units.withColumn("id", F.lit(None).cast("long")), "id"),
        found("open_operations", units.join(
            unfinished.select("order_id", "oper_key").distinct(), "order_id"), "oper_key"),
        found("open_buyoffs", open_buyoffs(serials, section_rows), "buyoff_id"),
        found("missing_items", units.join(planned, "order_id").join(
            installed, [*SERIAL, "step_key", "part_no"], "left_anti"), "plnd_item_id"),
        found("missing_values", units.join(
            specs.select("order_id", "dat_col_id").distinct(), "order_id").join(
            measured, [*SERIAL, "dat_col_id"], "left_anti"), "dat_col_id"),
        found("bad_values", semi_join(latest, units, list(SERIAL)), "dat_col_id"),
    ]).distinct()
    counts = findings.groupBy(*SERIAL).agg(*[
        F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(kind) for kind in _CLOSURE_COUNTS])
    return counts.withColumn("closable", sum(F.col(c) for c in _CLOSURE_COUNTS) == 0)


def numbers_by_data(orders: DataFrame, measurements: DataFrame) -> DataFrame:
    """``order_no, measured``: whether any order of that number has a measurement."""
    ids = measurements.select("order_id").distinct().withColumn("measured", F.lit(True))
    return (orders.where("order_no IS NOT NULL").select("order_id", "order_no")
            .join(ids, "order_id", "left")
            .groupBy("order_no").agg(F.coalesce(F.bool_or("measured"), F.lit(False)).alias("measured")))


def changed_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Orders whose complete records differ between two deliveries, and the columns that do.

    Both sides are results of :func:`strata.plans.work_orders.full_records`. ``change`` is
    'new', 'removed' or 'changed'; ``sections`` is null unless 'changed'. The order of rows in
    a section doesn't matter, their number does.
    """
    compared = sorted(("order_no", "plan_no", "configuration", *RECORD_SECTIONS))
    a, b = F.col("a"), F.col("b")
    both = earlier.select("order_id", F.struct(*compared).alias("a")).join(
        later.select("order_id", F.struct(*compared).alias("b")), "order_id", "full")
    differ = F.array_compact(F.array(*[
        F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in compared]))
    change = F.when(a.isNull(), "new").when(b.isNull(), "removed").otherwise("changed")
    return (both.select("order_id", F.when(b.isNull(), a["order_no"]).otherwise(b["order_no"])
                        .alias("order_no"), change.alias("change"), differ.alias("sections"))
            .where((F.col("change") != "changed") | (F.size("sections") > 0))
            .withColumn("sections", F.when(F.col("change") == "changed", F.col("sections"))))


def refresh_documents(spark: SparkSession, changes: DataFrame, orders: DataFrame, oper: DataFrame,
                      spec: DataFrame, measurement: DataFrame, folder: str) -> DataFrame:
    """Write the documents of new and changed orders into ``folder``; all others stay untouched.

    ``folder`` holds the documents and manifest of an earlier run; new orders are added to its
    manifest. Returns the manifest of the documents written now.
    """
    stale = semi_join(orders, changes.where("change <> 'removed'"), "order_id")
    documents = render_xml(sections(stale, oper, spec, measurement, n=0))
    written = reliable_checkpoint(write_documents(documents, folder, "order_no", "document"))
    known = spark.read.parquet(f"{folder}/_manifest")
    written.join(known, "order_no", "left_anti").write.mode("append").parquet(f"{folder}/_manifest")
    return written


# Jobs over a folder of tables ------------------------------------------------------


def work_order_open_buyoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open buyoffs of every serial in ``wo_serial``."""
    return open_buyoffs(table(spark, tables_dir, "wo_serial"), table(spark, tables_dir, "wo_section"))


def work_order_limit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of ``wo_measurement`` beyond the limits in ``wo_spec``."""
    return limit_violations(table(spark, tables_dir, "wo_spec"),
                            table(spark, tables_dir, "wo_measurement"))


def work_order_closure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every serial in ``wo_serial`` still lacks."""
    return closure_check(*[table(spark, tables_dir, name) for name in (
        "wo_serial", "wo_oper", "wo_section", "wo_spec", "wo_measurement")])


def work_order_measured_numbers(spark: SparkSession, tables_dir: str,
                                report: str | None = None) -> DataFrame:
    """Order numbers with measured values.

    All numbers are stored in ``report`` (default: a new work folder), those without data
    under ``measured=false``.
    """
    report = report or work_dir(spark, "measured-numbers")
    numbers_by_data(table(spark, tables_dir, "wo_order"), table(spark, tables_dir, "wo_measurement")
                    ).write.partitionBy("measured").parquet(report)
    stored = spark.read.schema("order_no string, measured boolean").parquet(report)
    return stored.where("measured").select("order_no")


# Reference SQL (DuckDB) --------------------------------------------------------------

OPEN_BUYOFFS_SQL = """
WITH s AS (SELECT DISTINCT order_id, serial_no FROM wo_serial),
b AS (SELECT DISTINCT order_id, buyoff_id, oper_no, buyoff_type FROM wo_section
      WHERE section = 'buyoffs' AND buyoff_id IS NOT NULL AND optional_flag IS DISTINCT FROM 'Y'),
g AS (SELECT order_id, serial_id, buyoff_id, time_stamp, buyoff_status,
             row_number() OVER (PARTITION BY order_id, serial_id, buyoff_id
                                ORDER BY time_stamp DESC, buyoff_status DESC) AS n
      FROM wo_section WHERE section = 'signoffs' AND time_stamp IS NOT NULL
        AND buyoff_status IS NOT NULL)
SELECT s.order_id, s.serial_no, b.buyoff_id, b.oper_no, b.buyoff_type,
       g.buyoff_status AS last_status, g.time_stamp AS last_signed
FROM s JOIN b ON s.order_id = b.order_id
LEFT JOIN g ON g.n = 1 AND g.order_id = s.order_id AND g.serial_id = s.serial_no
           AND g.buyoff_id = b.buyoff_id
WHERE g.buyoff_status IS DISTINCT FROM 'ACCEPT'
"""

LIMIT_CHECK_SQL = r"""
WITH m AS (
  SELECT m.order_id, m.serial_id, m.dat_col_id, s.dat_col_title, m.dcvalue, s.lower_limit,
         s.upper_limit, m.time_stamp,
         regexp_full_match(m.dcvalue, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') AS readable,
         TRY_CAST(regexp_replace(m.dcvalue, '\s', '', 'g') AS DOUBLE) AS v
  FROM wo_measurement m JOIN wo_spec s ON m.dat_col_id = s.dat_col_id
  WHERE m.dcvalue IS NOT NULL)
SELECT DISTINCT order_id, serial_id, dat_col_id, dat_col_title, dcvalue, lower_limit, upper_limit,
       time_stamp, CASE WHEN NOT readable THEN 'unreadable' WHEN v < lower_limit THEN 'low'
                        ELSE 'high' END AS verdict
FROM m WHERE NOT readable OR v < lower_limit OR v > upper_limit
"""

CLOSURE_CHECK_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, serial_no FROM wo_serial),
open_b AS ({OPEN_BUYOFFS_SQL}), bad AS ({LIMIT_CHECK_SQL}),
o AS (SELECT order_id, count(DISTINCT oper_key) AS n FROM wo_oper
      WHERE oper_status IS NULL OR oper_status NOT IN ('COMPLETE', 'SKIPPED') GROUP BY ALL),
b AS (SELECT order_id, serial_no, count(DISTINCT buyoff_id) AS n FROM open_b GROUP BY ALL),
i AS (SELECT s.order_id, s.serial_no, count(DISTINCT p.plnd_item_id) AS n
      FROM s JOIN wo_section p ON p.order_id = s.order_id AND p.section = 'parts'
        AND p.optional_flag IS DISTINCT FROM 'Y'
      WHERE NOT EXISTS (FROM wo_section x WHERE x.section = 'installed_items'
        AND x.order_id = s.order_id AND x.serial_id = s.serial_no AND x.step_key = p.step_key
        AND x.part_no = p.part_no) GROUP BY ALL),
v AS (SELECT s.order_id, s.serial_no, count(DISTINCT c.dat_col_id) AS n
      FROM s JOIN wo_spec c ON c.order_id = s.order_id
      WHERE NOT EXISTS (FROM wo_measurement m WHERE m.order_id = s.order_id
        AND m.serial_id = s.serial_no AND m.dat_col_id = c.dat_col_id AND m.dcvalue IS NOT NULL)
      GROUP BY ALL),
l AS (SELECT *, rank() OVER (PARTITION BY order_id, serial_id, dat_col_id
                             ORDER BY time_stamp DESC NULLS LAST) AS r
      FROM wo_measurement WHERE dcvalue IS NOT NULL),
w AS (SELECT l.order_id, l.serial_id AS serial_no, count(DISTINCT l.dat_col_id) AS n
      FROM l JOIN bad ON bad.order_id = l.order_id AND bad.serial_id = l.serial_id
        AND bad.dat_col_id = l.dat_col_id AND bad.dcvalue = l.dcvalue
        AND bad.time_stamp IS NOT DISTINCT FROM l.time_stamp
      WHERE l.r = 1 GROUP BY ALL)
SELECT order_id, serial_no, coalesce(o.n, 0) AS open_operations, coalesce(b.n, 0) AS open_buyoffs,
       coalesce(i.n, 0) AS missing_items, coalesce(v.n, 0) AS missing_values,
       coalesce(w.n, 0) AS bad_values,
       coalesce(o.n, 0) + coalesce(b.n, 0) + coalesce(i.n, 0) + coalesce(v.n, 0)
         + coalesce(w.n, 0) = 0 AS closable
FROM s LEFT JOIN o USING (order_id) LEFT JOIN b USING (order_id, serial_no)
LEFT JOIN i USING (order_id, serial_no) LEFT JOIN v USING (order_id, serial_no)
LEFT JOIN w USING (order_id, serial_no)
"""

MEASURED_NUMBERS_SQL = """
SELECT DISTINCT order_no FROM wo_order
WHERE order_no IS NOT NULL AND order_id IN (SELECT order_id FROM wo_measurement)
"""
