"""provmaster: provider master data built with Spark.

Reads the national provider registry, program enrollments, reassignments and certified
facilities; standardizes and deduplicates them; unpivots specialty slots; resolves
reassignment edges; links facilities to organizations by blocked fuzzy name matching;
and publishes normalized tables, a one-row-per-provider master and a coverage report.
"""
