"""The four sources of one build, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from provmaster.sources import tables as src


@dataclass
class Sources:
    registry: DataFrame
    enrollments: DataFrame
    reassignments: DataFrame | None
    facilities: DataFrame


def load(spark: SparkSession, folder: str, with_reassignments: bool = True) -> Sources:
    """Registry, enrollments, reassignments and facilities under canonical names.

    Without reassignments, that table isn't looked for.
    """
    return Sources(
        registry=src.registry(spark, folder),
        enrollments=src.enrollments(spark, folder),
        reassignments=src.reassignments(spark, folder) if with_reassignments else None,
        facilities=src.facilities(spark, folder),
    )
