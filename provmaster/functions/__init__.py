"""Column rules as native Spark expressions: labels, names, postal prefixes, tax-id
status, primary specialty, check digits and the exact token-sort similarity score."""
