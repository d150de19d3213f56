"""Publishing tables as Parquet or header CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Write options: header row, quotes doubled inside quoted fields, no trimming of
# spaces, NULL and '' both as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = ("parquet", "csv")


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Header CSV; typed columns are written as text (counts as decimal digits)."""
    cols = [df[c].cast("string").alias(c) for c in df.columns]
    df.select(*cols).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_table(df: DataFrame, out_dir: str, name: str,
                formats: Iterable[str] = ("parquet",)) -> dict[str, str]:
    """Write one table under `out_dir/<format>/<name>` in each requested format."""
    written = {}
    for fmt in formats:
        if fmt not in FORMATS:
            raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
        path = f"{out_dir.rstrip('/')}/{fmt}/{name}"
        written[fmt] = write_parquet(df, path) if fmt == "parquet" else write_csv(df, path)
    return written
