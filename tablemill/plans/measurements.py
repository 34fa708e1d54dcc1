"""Checks and repairs flower measurements by the range expected for each species.

Some sites enter millimetres where centimetres are asked for.  A measurement looks entered in
millimetres if it lies outside every expected range but a tenth of it lies inside one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import clean_label
from tablemill.operators.lookup import spread_lookup
from tablemill.plans.specimens import MEASUREMENTS, one_per_specimen
from tablemill.session import run_dir
from tablemill.sources.tables import read_table, written

#: What a measurement can be found to be; null where no range says anything about it.
EXPECTED, IN_MILLIMETRES, UNEXPECTED = "expected", "millimetres", "unexpected"


def _species_key(species: Column | str) -> Column:
    """Join key of a species; specimens without one share the empty key."""
    return F.coalesce(F.concat(F.lit("="), species), F.lit(""))


def ranges_by_species(ranges: DataFrame) -> DataFrame:
    """All ranges of each species in one row; the empty key has those of every species."""
    keys = F.array(_species_key("species"), F.lit(""))
    return (ranges.withColumn("species", clean_label("species"))
            .select(F.explode(keys).alias("species_key"), F.struct("measurement", "low", "high").alias("range"))
            .groupBy("species_key").agg(F.collect_set("range").alias("ranges")))


def lies_within(name: str, value: Column) -> Column:
    """Whether ``value`` lies within one of the row's ``ranges`` for the measurement ``name``."""
    return F.exists("ranges", lambda r: (r["measurement"] == name) & (value >= r["low"]) & (value <= r["high"])) \
        & ~F.isnan(value)


def _judged(name: str) -> Column:
    """A measurement's name, value and finding."""
    value = F.col(name)
    finding = (F.when(lies_within(name, value), F.lit(EXPECTED))
               .when(lies_within(name, value / 10), F.lit(IN_MILLIMETRES))
               .when(value.isNotNull() & F.exists("ranges", lambda r: r["measurement"] == name), F.lit(UNEXPECTED)))
    return F.struct(F.lit(name).alias("measurement"), value.alias("value"), finding.alias("finding"))


def judge_measurements(specimens: DataFrame, ranges: DataFrame, finding: str | None = None) -> DataFrame:
    """One row per specimen: ``specimen_id, site_code, species, judged`` (an array over the measurements).

    A specimen without a species is judged by the ranges of all species, and one of a species without
    ranges is not judged.  With ``finding``, only specimens with such a measurement are returned.  They are
    chosen before repeated rows are dropped, so that no others are shuffled for that.
    """
    def judged(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("species_key", _species_key(clean_label("species")))
        found = spread_lookup(keyed, ranges_by_species(ranges), ["species_key"], "specimen_id")
        return found.withColumn("judged", F.array(*map(_judged, MEASUREMENTS)))

    kept = ["site_code", *MEASUREMENTS, "species"]
    if finding is None:
        found = judged(one_per_specimen(specimens, kept))
    else:
        chosen = judged(specimens.select("specimen_id", *kept)).where(
            F.exists("judged", lambda each: each["finding"] == finding))
        found = one_per_specimen(chosen, [*kept, "judged"])
    return found.select("specimen_id", "site_code", clean_label("species").alias("species"), "judged")


def _listed(judged: DataFrame, finding: str) -> DataFrame:
    chosen = F.filter("judged", lambda each: each["finding"] == finding)
    return judged.select("specimen_id", "site_code", "species", F.inline(chosen)).drop("finding")


def unit_errors(judged: DataFrame) -> DataFrame:
    """The measurements that look entered in millimetres, as stored and in centimetres."""
    return _listed(judged, IN_MILLIMETRES).select(
        "specimen_id", "measurement", "site_code", "species", "value", (F.col("value") / 10).alias("value_cm"))


def specimen_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen measurements that look entered in millimetres."""
    return unit_errors(judge_measurements(read_table(spark, data_dir, "specimens"),
                                          read_table(spark, data_dir, "measurement_ranges"), IN_MILLIMETRES))


@dataclass
class CleanedMeasurements:
    """Tables written by :func:`run_measurement_cleaning`."""

    cleaned: DataFrame      # one row per specimen
    converted: DataFrame    # measurements converted from millimetres
    unexpected: DataFrame   # measurements outside every range, for review


def run_measurement_cleaning(spark: SparkSession, specimens: DataFrame, ranges: DataFrame, out_dir: str
                             ) -> CleanedMeasurements:
    """Convert measurements entered in millimetres, and list what was converted and what stays unexpected.

    Every measurement is judged once; the lists are read from the written result.
    """
    def repaired(place: int, name: str) -> Column:
        each = F.col("judged")[place]
        return F.when(each["finding"] == IN_MILLIMETRES, each["value"] / 10).otherwise(each["value"]).alias(name)

    def count(finding: str) -> Column:
        return F.size(F.filter("judged", lambda each: each["finding"] == finding))

    table = written(judge_measurements(specimens, ranges).select(
        "specimen_id", "site_code", "species", *[repaired(*each) for each in enumerate(MEASUREMENTS)],
        count(IN_MILLIMETRES).alias("n_converted"), count(UNEXPECTED).alias("n_unexpected"), "judged"),
        f"{out_dir}/specimens")
    return CleanedMeasurements(
        cleaned=table.drop("judged"),
        converted=written(unit_errors(table.where("n_converted > 0")), f"{out_dir}/converted"),
        unexpected=written(_listed(table.where("n_unexpected > 0"), UNEXPECTED), f"{out_dir}/unexpected"))


def specimen_measurement_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """All specimens with their measurements in centimetres, and how many were converted or stay unexpected."""
    return run_measurement_cleaning(spark, read_table(spark, data_dir, "specimens"),
                                    read_table(spark, data_dir, "measurement_ranges"),
                                    run_dir(spark, "specimen_measurement_cleaning")).cleaned


# --- result SQL --------------------------------------------------------------------------

_NAMES_SQL = ", ".join(f"'{name}'" for name in MEASUREMENTS)

JUDGED_MEASUREMENTS_SQL = f"""
one_specimen AS (
  SELECT DISTINCT specimen_id, site_code, lower(trim(species)) AS species, {", ".join(MEASUREMENTS)} FROM specimens),
measured AS (
  SELECT specimen_id, site_code, species, unnest([{_NAMES_SQL}]) AS measurement,
         unnest([{", ".join(MEASUREMENTS)}]) AS value FROM one_specimen),
fits AS (
  SELECT m.specimen_id, m.measurement, count(r.low) AS n_ranges,
         count(*) FILTER (WHERE m.value BETWEEN r.low AND r.high) AS n_fitting,
         count(*) FILTER (WHERE m.value / 10 BETWEEN r.low AND r.high) AS n_fitting_cm
  FROM measured m LEFT JOIN measurement_ranges r
    ON r.measurement = m.measurement AND (m.species IS NULL OR lower(trim(r.species)) = m.species)
  WHERE m.value IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT m.*, coalesce(n_fitting = 0 AND n_fitting_cm > 0, false) AS millimetres,
         coalesce(n_ranges > 0 AND n_fitting = 0 AND n_fitting_cm = 0, false) AS unexpected
  FROM measured m LEFT JOIN fits USING (specimen_id, measurement))
"""

SPECIMEN_UNIT_ERRORS_SQL = f"""WITH {JUDGED_MEASUREMENTS_SQL}
SELECT specimen_id, measurement, site_code, species, value, value / 10 AS value_cm FROM judged WHERE millimetres"""

SPECIMEN_MEASUREMENT_CLEANING_SQL = f"""WITH {JUDGED_MEASUREMENTS_SQL}
SELECT specimen_id, site_code, species, {", ".join(
    f"max(CASE WHEN millimetres THEN value / 10 ELSE value END) FILTER (WHERE measurement = '{name}') AS {name}"
    for name in MEASUREMENTS)},
       CAST(count(*) FILTER (WHERE millimetres) AS INTEGER) AS n_converted,
       CAST(count(*) FILTER (WHERE unexpected) AS INTEGER) AS n_unexpected
FROM judged GROUP BY specimen_id, site_code, species"""
