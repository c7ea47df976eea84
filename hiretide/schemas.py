"""Input schemas and column lists for the published tables."""

COMPANIES = "token STRING, name STRING, ats STRING, segment STRING"
RESPONSES = "snapshot_date DATE, fetched_at TIMESTAMP, ats STRING, token STRING, status INT, body STRING"
LANDING_FILES = "file_path STRING, file_text STRING"
SNAPSHOTS = (
    "snapshot_date DATE, fetched_at TIMESTAMP, ats STRING, company_name STRING, "
    "company_token STRING, segment STRING, posting_id STRING, posting_key STRING, "
    "payload_hash STRING"
)
PAYLOADS = (
    "posting_key STRING, payload_hash STRING, first_seen_date DATE, payload STRING"
)
TAXONOMY = "skill STRING, category STRING, pattern STRING, confidence STRING"
SKILL_REVIEWS = (
    "review_id BIGINT, posting_key STRING, payload_hash STRING, reviewed_at TIMESTAMP, "
    "required_skills ARRAY<STRING>, preferred_skills ARRAY<STRING>"
)
SAVED_SEARCHES = (
    "search_id BIGINT, search_text STRING, family STRING, seniority STRING, skill STRING, "
    "data_only BOOLEAN, remote_only BOOLEAN, pay_only BOOLEAN, sort_by STRING, "
    "sort_ascending BOOLEAN"
)
RAW_POSTINGS = (
    "snapshot_date DATE, fetched_at TIMESTAMP, ats STRING, company_name STRING, "
    "company_token STRING, segment STRING, posting_id STRING, payload STRING"
)
LISTINGS = (
    "posting_key STRING, requisition_key STRING, snapshot_date DATE, company_token STRING, "
    "job_family STRING, seniority_band STRING, is_people_leadership BOOLEAN, is_remote BOOLEAN, "
    "has_disclosed_pay BOOLEAN, posting_count INT"
)
SKETCHES = "snapshot_date DATE, segment STRING, snapshot_rows BIGINT, postings BINARY, versions BINARY"
SNAPSHOT_FACT = f"{LISTINGS}, requisition_weight DOUBLE"

# Composite key of a posting version. The hash comes first because it sorts faster than keys
# with a shared prefix.
VERSION_KEY = ["payload_hash", "posting_key"]

SNAPSHOT_COLUMNS = [field.split()[0] for field in SNAPSHOTS.split(", ")]
PAYLOAD_COLUMNS = [field.split()[0] for field in PAYLOADS.split(", ")]
RAW_COLUMNS = [field.split()[0] for field in RAW_POSTINGS.split(", ")]
LISTING_COLUMNS = [field.split()[0] for field in LISTINGS.split(", ")]
STAGED_COLUMNS = """
    posting_key snapshot_date ats company_token company_name segment posting_id title location_raw
    department team employment_type job_url published_at updated_at compensation_summary is_remote
    description_text
""".split()
UNIFIED_COLUMNS = [
    *STAGED_COLUMNS,
    "requisition_key",
    "seniority_band",
    "is_people_leadership",
    "job_family",
]
DIM_POSTING_COLUMNS = """
    posting_key requisition_key posting_id ats company_token company_name segment title job_family
    seniority_band is_people_leadership department team employment_type location_raw is_remote
    job_url compensation_summary has_disclosed_pay published_at first_seen_date last_seen_date
    snapshots_observed is_open days_since_published days_observed_open
""".split()
