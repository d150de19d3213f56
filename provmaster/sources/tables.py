"""Reading the four sources and mapping their raw headers to canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.schemas import (
    ENROLLMENT_HEADERS, ENROLLMENT_KEYS, FACILITY_HEADERS, FACILITY_KEYS,
    REASSIGNMENT_HEADERS, REASSIGNMENT_KEYS, REGISTRY_COLUMNS, REGISTRY_HEADERS,
    REGISTRY_KEYS, REL_REASSIGNMENT_SCHEMA,
)

# Table names of the four sources inside a source folder of Parquet tables.
REGISTRY_TABLE = "npi_registry"
ENROLLMENT_TABLE = "enrollments"
REASSIGNMENT_TABLE = "reassignments"
FACILITY_TABLE = "facilities"

# The registry tables of a source folder already carry canonical names.
REGISTRY_CANONICAL: dict[str, str] = {c: c for c in REGISTRY_COLUMNS}


def _is_slot(name: str) -> bool:
    return name.startswith("code_") or name.startswith("switch_")


def canonical(df: DataFrame, headers: dict[str, str], keys: tuple[str, ...] = (),
              skip_missing_slots: bool = False) -> DataFrame:
    """Select the configured raw headers under their canonical names.

    Unmapped columns are dropped. A missing key column is an error; another missing
    column reads as a typed NULL, except taxonomy slot columns, which are skipped when
    `skip_missing_slots` is set (so later steps see only the slots a release has).
    """
    present = set(df.columns)
    out = []
    for name, raw in headers.items():
        if raw in present:
            out.append(F.col(f"`{raw}`").cast("string").alias(name))
        elif name in keys:
            raise ValueError(f"source lacks key column {raw!r} ({name})")
        elif skip_missing_slots and _is_slot(name):
            continue
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table `name` inside `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def registry(spark: SparkSession, folder: str,
             headers: dict[str, str] = REGISTRY_CANONICAL) -> DataFrame:
    return canonical(read_table(spark, folder, REGISTRY_TABLE), headers, REGISTRY_KEYS,
                     skip_missing_slots=True)


def enrollments(spark: SparkSession, folder: str,
                headers: dict[str, str] = ENROLLMENT_HEADERS) -> DataFrame:
    return canonical(read_table(spark, folder, ENROLLMENT_TABLE), headers, ENROLLMENT_KEYS)


def reassignments(spark: SparkSession, folder: str,
                  headers: dict[str, str] = REASSIGNMENT_HEADERS) -> DataFrame:
    return canonical(read_table(spark, folder, REASSIGNMENT_TABLE), headers,
                     REASSIGNMENT_KEYS)


def facilities(spark: SparkSession, folder: str,
               headers: dict[str, str] = FACILITY_HEADERS) -> DataFrame:
    return canonical(read_table(spark, folder, FACILITY_TABLE), headers, FACILITY_KEYS)


def empty_rel_reassignment(spark: SparkSession) -> DataFrame:
    """The typed empty edge table used when no reassignment source is given."""
    return spark.createDataFrame([], REL_REASSIGNMENT_SCHEMA)


def registry_raw_headers() -> dict[str, str]:
    """The registry map from canonical names to the raw headers of the CSV release."""
    return dict(REGISTRY_HEADERS)
