"""Jobs that build the master tables from a source folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.operators.clustering import along_curve
from provmaster.plans import build as b
from provmaster.plans.sources import load
from provmaster.schemas import DEFAULT_LINK_THRESHOLD, MASTER_COLUMNS
from provmaster.session import new_output_dir
from provmaster.sources import csv, sinks
from provmaster.sources import tables as src
from provmaster.sources.csv import read_csv_text


def dim_npi(spark: SparkSession, folder: str) -> DataFrame:
    """Provider identity dimension: one standardized row per registry npi."""
    return b.dim_npi(src.registry(spark, folder))


def dim_npi_presumed_unique(spark: SparkSession, folder: str) -> DataFrame:
    """dim_npi for a registry trusted to hold one row per npi: every row is kept."""
    return b.dim_npi(src.registry(spark, folder), assume_unique=True)


def bridge_npi_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Long specialty table: one row per filled slot of every registry row."""
    return b.bridge_npi_taxonomy(src.registry(spark, folder))


def rel_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Reassignment edges resolved through the enrollments in both roles, distinct."""
    return b.rel_reassignment(src.enrollments(spark, folder), src.reassignments(spark, folder))


def dim_ccn(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension: one row per ccn, preferring the smallest name."""
    return b.dim_ccn(src.facilities(spark, folder))


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return dim_ccn(spark, folder), dim_npi(spark, folder)


def bridge_ccn_npi(spark: SparkSession, folder: str,
                   threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """Fuzzy facility-to-organization links within a postal prefix, at least 88."""
    d_ccn, d_npi = _dims(spark, folder)
    return b.bridge_ccn_npi(d_ccn, d_npi, threshold)


def bridge_ccn_npi_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Facility links by equal normalized names within a postal prefix, scored 100."""
    d_ccn, d_npi = _dims(spark, folder)
    return b.bridge_ccn_npi(d_ccn, d_npi, method="exact")


def tables(spark: SparkSession, folder: str, current: bool = False,
           with_reassignments: bool = True) -> dict[str, DataFrame]:
    """The seven tables of a folder, lazily; `current` builds from the merged snapshot."""
    s = load(spark, folder, with_reassignments)
    registry = b.current_registry(s.registry) if current else s.registry
    return b.build_tables(registry, s.enrollments,
                          s.reassignments, s.facilities,
                          assume_unique=current)


def provider_master(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalized master: one row per npi with specialties, reassignments and links."""
    return tables(spark, folder)["provider_master"]


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build summary: ten counts over the normalized tables and two gap rows."""
    return tables(spark, folder)["coverage_report"]


def provider_master_current(spark: SparkSession, folder: str) -> DataFrame:
    """The master rebuilt from the merged snapshot: each npi's most recent row."""
    t = tables(spark, folder, current=True)
    out = new_output_dir(spark, "provider_master_current")
    return spark.read.parquet(sinks.write_parquet(t["provider_master"], out))


def master_without_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """The master built with no reassignment source: blank lists and zero counts."""
    t = tables(spark, folder, with_reassignments=False)
    out = new_output_dir(spark, "master_without_reassignments")
    sinks.write_table(t["rel_reassignment"], out, "rel_reassignment")
    return t["provider_master"].select(
        "npi", "reassigns_to_billing_npis", "reassigns_to_billing_orgs",
        "reassignment_out_count", "receives_reassignment_from_npis", "reassignment_in_count")


def provider_master_build(spark: SparkSession, folder: str,
                          formats: tuple[str, ...] = ("parquet",), out_dir: str | None = None,
                          with_reassignments: bool = True) -> DataFrame:
    """Whole build: read the sources, publish the seven tables, return the report.

    The tables are written under `out_dir`, replacing those of an earlier build there;
    without one, in a new folder of the shared folder.
    """
    s = load(spark, folder, with_reassignments)
    out = out_dir or new_output_dir(spark, "provider_master_build")
    published = b.build(spark, s.registry, s.enrollments, s.reassignments, s.facilities,
                        out, formats)
    return published["coverage_report"]


def master_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The master published as header CSV and read back with every column as text."""
    out = new_output_dir(spark, "master_csv_roundtrip")
    path = sinks.write_table(provider_master(spark, folder), out, "provider_master",
                             ("csv",))["csv"]
    return read_csv_text(spark, path).select(*MASTER_COLUMNS)


def master_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All seven tables published as Parquet; the master read back with its types."""
    out = new_output_dir(spark, "master_parquet_roundtrip")
    s = load(spark, folder)
    published = b.build(spark, s.registry, s.enrollments, s.reassignments, s.facilities,
                        out, ("parquet",))
    return published["provider_master"]


def bridge_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The taxonomy bridge written globally sorted by (npi, slot) and read back in order."""
    out = new_output_dir(spark, "bridge_sorted")
    bridge = b.bridge_npi_taxonomy(src.registry(spark, folder)).orderBy("npi", "slot")
    sinks.write_parquet(bridge, out)
    return spark.read.parquet(out).orderBy("npi", "slot")


def parquet_state_slice(spark: SparkSession, folder: str, state: str = "IL") -> DataFrame:
    """A one-state organization slice read from the published master.

    The master is clustered by state, type and specialty, and the filters are applied at the
    Parquet read, so most row groups outside the slice are skipped.
    """
    return (master_clustered(spark, folder)
            .where((F.col("state") == F.lit(state)) & (F.col("entity_type") == "2")))


def master_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The master published so that filters by state, type or specialty skip most of it."""
    out = new_output_dir(spark, "master_clustered")
    master = spark.read.parquet(sinks.write_parquet(provider_master(spark, folder), f"{out}/as_built"))
    clustered = along_curve(master, ["state", "entity_type", "primary_taxonomy"])
    return spark.read.parquet(sinks.write_parquet(clustered, f"{out}/clustered"))


def build_from_files(spark: SparkSession, registry: str | list[str],
                     enrollments: str | list[str], facilities: str | list[str], out_dir: str,
                     reassignments: str | list[str] | None = None,
                     headers: dict[str, dict[str, str]] | None = None,
                     formats: tuple[str, ...] = ("parquet",),
                     threshold: float = DEFAULT_LINK_THRESHOLD,
                     assume_unique: bool = False) -> dict[str, DataFrame]:
    """Build the seven tables from the sources' header CSV files and publish them.

    Each source is given as paths of files, folders or globs; reassignments may be left
    out. `headers` maps a source's name to its own map from canonical names to headers.
    Tables of an earlier build in `out_dir` are replaced. `assume_unique` trusts the
    registry to hold one row per npi.
    """
    own = lambda name: {"headers": headers[name]} if headers and name in headers else {}
    return b.build(
        spark, csv.read_registry_csv(spark, registry, **own("registry")),
        csv.read_enrollment_csv(spark, enrollments, **own("enrollments")),
        csv.read_reassignment_csv(spark, reassignments, **own("reassignments"))
        if reassignments else None,
        csv.read_facility_csv(spark, facilities, **own("facilities")),
        out_dir, formats, threshold, assume_unique)


def facility_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Practitioners behind each facility: those reassigning to its linked organization."""
    t = tables(spark, folder, current=True)
    people = t["dim_npi"].select(F.col("npi").alias("ind_npi"), "individual_name",
                                 "primary_taxonomy")
    members = (t["rel_reassignment"].where("ind_npi <> '' and bill_npi <> ''")
               .select(F.col("bill_npi").alias("org_npi"), "ind_npi").distinct())
    links = t["bridge_ccn_npi"].withColumnRenamed("npi", "org_npi")
    return (links.join(members, "org_npi").join(people, "ind_npi", "left")
            .select("ccn", "facility_name", "org_npi", "match_score", "ind_npi",
                    "individual_name", "primary_taxonomy"))
