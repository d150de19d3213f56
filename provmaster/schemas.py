"""Column maps, output schemas and fixed vocabularies of the provider master build.

Every source column is text. A source is described by a map from canonical column
names to the raw headers of the published files, so a renamed header is a
configuration change and never a code change.
"""

from __future__ import annotations

from pyspark.sql import types as T

SLOT_COUNT = 15

# Registry (national provider file): canonical name -> raw CSV header.
REGISTRY_HEADERS: dict[str, str] = {
    "npi": "NPI",
    "entity_type": "Entity Type Code",
    "replacement_npi": "Replacement NPI",
    "ein": "Employer Identification Number (EIN)",
    "org_name": "Provider Organization Name (Legal Business Name)",
    "last_name": "Provider Last Name (Legal Name)",
    "first_name": "Provider First Name",
    "addr1": "Provider First Line Business Practice Location Address",
    "city": "Provider Business Practice Location Address City Name",
    "state": "Provider Business Practice Location Address State Name",
    "zip": "Provider Business Practice Location Address Postal Code",
    "enumeration_date": "Provider Enumeration Date",
    "last_update": "Last Update Date",
    "deactivation_date": "NPI Deactivation Date",
    "is_sole_prop": "Is Sole Proprietor",
    "is_subpart": "Is Organization Subpart",
    "parent_lbn": "Parent Organization LBN",
}
for _i in range(1, SLOT_COUNT + 1):
    REGISTRY_HEADERS[f"code_{_i}"] = f"Healthcare Provider Taxonomy Code_{_i}"
    REGISTRY_HEADERS[f"switch_{_i}"] = f"Healthcare Provider Primary Taxonomy Switch_{_i}"
# The release file a row came from; it has no header of its own in the source.
REGISTRY_HEADERS["source_file"] = "source_file"

REGISTRY_COLUMNS: list[str] = list(REGISTRY_HEADERS)

# Enrollment file: canonical name -> raw header.
ENROLLMENT_HEADERS: dict[str, str] = {
    "npi": "NPI",
    "pac_id": "PECOS_ASCT_CNTL_ID",
    "enrollment_id": "ENRLMT_ID",
    "provider_type": "PROVIDER_TYPE_DESC",
    "state": "STATE_CD",
    "org_name": "ORG_NAME",
    "first_name": "FIRST_NAME",
    "last_name": "LAST_NAME",
}

# Reassignment file: canonical name -> raw header.
REASSIGNMENT_HEADERS: dict[str, str] = {
    "reasgn_enrollment_id": "REASGN_BNFT_ENRLMT_ID",
    "rcv_enrollment_id": "RCV_BNFT_ENRLMT_ID",
}

# Facility file: canonical name -> raw header.
FACILITY_HEADERS: dict[str, str] = {
    "ccn": "PRVDR_NUM",
    "name": "FAC_NAME",
    "addr": "ST_ADR",
    "city": "CITY_NAME",
    "state": "STATE_CD",
    "zip": "ZIP_CD",
    "category": "PRVDR_CTGRY_CD",
}

# Key columns: a source without them cannot be built and is an error.
REGISTRY_KEYS = ("npi",)
ENROLLMENT_KEYS = ("npi", "enrollment_id")
REASSIGNMENT_KEYS = ("reasgn_enrollment_id", "rcv_enrollment_id")
FACILITY_KEYS = ("ccn",)

# Entity type codes and their labels.
TYPE_LABELS = {"1": "Individual (Type 1)", "2": "Organization (Type 2)"}
UNKNOWN_TYPE_LABEL = "Unknown"

# Tax-id values that mean "suppressed" after trimming and upper-casing (NULL also does).
TIN_SENTINELS = ("", "<UNAVAIL>", "UNAVAIL", "NA", "N/A")
TIN_SUPPRESSED = "suppressed_unavail"
TIN_PRESENT = "present_unexpected"

# Tokens dropped when normalizing organization and facility names for matching.
NOISE_TOKENS = (
    "INC", "LLC", "LLP", "PC", "PA", "LTD", "CO", "THE", "OF", "AND",
    "CORP", "CORPORATION", "GROUP", "ASSOC", "ASSOCIATES",
)

LIST_SEPARATOR = "; "
DEFAULT_LINK_THRESHOLD = 88.0
FUZZY_METHOD = "name+zip5_fuzzy"
EXACT_METHOD = "name+zip5_exact"

# The two fixed rows of the coverage report naming data that public sources lack.
GAP_ROWS = (
    ("GAP_tin_per_npi", "NOT PUBLIC (confidential / <UNAVAIL>)"),
    ("GAP_claim_level_rendering_attending", "NOT PUBLIC (claims are PHI)"),
)


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


DIM_NPI_COLUMNS = [
    "npi", "entity_type", "type_label", "org_name", "individual_name", "is_sole_prop",
    "is_subpart", "parent_lbn", "addr1", "city", "state", "zip", "zip5",
    "primary_taxonomy", "tin_status",
]
DIM_NPI_SCHEMA = _strings(DIM_NPI_COLUMNS)

BRIDGE_TAXONOMY_SCHEMA = T.StructType([
    T.StructField("npi", T.StringType(), True),
    T.StructField("taxonomy_code", T.StringType(), True),
    T.StructField("is_primary", T.BooleanType(), True),
    T.StructField("slot", T.IntegerType(), True),
])

REL_REASSIGNMENT_COLUMNS = [
    "ind_npi", "ind_name", "reasgn_enrollment_id", "bill_npi", "bill_org_name",
    "rcv_enrollment_id",
]
REL_REASSIGNMENT_SCHEMA = _strings(REL_REASSIGNMENT_COLUMNS)

DIM_CCN_COLUMNS = ["ccn", "name", "addr", "city", "state", "zip", "zip5", "category"]
DIM_CCN_SCHEMA = _strings(DIM_CCN_COLUMNS)

BRIDGE_CCN_SCHEMA = T.StructType([
    T.StructField("ccn", T.StringType(), True),
    T.StructField("facility_name", T.StringType(), True),
    T.StructField("npi", T.StringType(), True),
    T.StructField("match_score", T.DoubleType(), True),
    T.StructField("match_method", T.StringType(), True),
])

MASTER_EXTRA_COLUMNS = [
    "all_taxonomies", "taxonomy_count", "reassigns_to_billing_npis",
    "reassigns_to_billing_orgs", "reassignment_out_count",
    "receives_reassignment_from_npis", "reassignment_in_count", "linked_ccns",
    "linked_ccn_names", "ccn_match_scores",
]
MASTER_COLUMNS = DIM_NPI_COLUMNS + MASTER_EXTRA_COLUMNS
MASTER_COUNT_COLUMNS = ("taxonomy_count", "reassignment_out_count", "reassignment_in_count")
MASTER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in DIM_NPI_COLUMNS]
    + [
        T.StructField(
            n, T.LongType() if n in MASTER_COUNT_COLUMNS else T.StringType(), True
        )
        for n in MASTER_EXTRA_COLUMNS
    ]
)

COVERAGE_SCHEMA = _strings(["metric", "value"])

# Names of the seven published tables, in build order.
OUTPUT_TABLES = (
    "dim_npi", "bridge_npi_taxonomy", "rel_reassignment", "dim_ccn", "bridge_ccn_npi",
    "provider_master", "coverage_report",
)
