"""Explicit schemas for the inputs and core tables. The library never uses schema inference."""

HOURS_SCHEMA = "date INT, hour INT"
FACT_SCHEMA = "date INT, hour INT, domain STRING, page STRING, page_view_count INT"
LEDGER_SCHEMA = "file_name STRING, date INT, hour INT"
BLACKLIST_SCHEMA = "domain STRING, page STRING"
QUARANTINE = (
    "date INT, hour INT, file_name STRING, reject_reason STRING, raw_line STRING"
)

REQUESTS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP_NTZ, conf STRING"
REJECTED_REQUESTS_SCHEMA = f"{REQUESTS_SCHEMA}, error STRING"
REQUEST_OUTCOMES_SCHEMA = (
    "request_id BIGINT, outcome STRING, loaded_hours BIGINT, missing_hours BIGINT, "
    "unreachable_hours BIGINT, rejected_hours BIGINT, first_failed_file STRING"
)
CHANGED_HOURS_SCHEMA = f"{HOURS_SCHEMA}, cause STRING"

DUMP_FILES_SCHEMA = "file_name STRING, published_at TIMESTAMP_NTZ"
DUMP_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
BLACKLIST_LINES_SCHEMA = "line_id BIGINT, line STRING"
FILE_LISTING_SCHEMA = "file_name STRING, size_bytes BIGINT"

# Join and grouping keys that identify an hour and a page.
HOUR_KEY = ["date", "hour"]
PAGE_KEY = ["domain", "page"]
