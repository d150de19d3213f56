"""Reusable DataFrame operators: skew-safe keyed dedup, slot unpivot, two-role lookup,
rollups, blocked linking, exact similarity self-join and iterative graph jobs."""
