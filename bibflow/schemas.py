"""Schemas of the stored tables, as Spark DDL."""

WORKS = (
    "seq bigint, id string, doi string, title string, "
    "ids struct<catalog: string, doi: string, mag: string, pmid: string, pmcid: string>, "
    "publication_year bigint, publication_date string, created_date string, updated_date string, "
    "cited_by_count bigint, is_retracted boolean, is_xpac boolean, "
    "biblio struct<volume: string, issue: string, first_page: string, last_page: string>, "
    "primary_location struct<source: string>, "
    "authorships array<struct<author_position: string, author: struct<display_name: string, orcid: string>>>, "
    "locations array<string>, topics array<string>, referenced_works array<string>, related_works array<string>, "
    "abstract_inverted_index map<string, array<int>>, abstract string"
)

WORK_PAGES = ("request_id bigint, date_basis string, slice_date date, page_no bigint, cursor string, "
              "fetched_at timestamp_ntz, body string")

SCAN_ANSWERS = ("request_id bigint, date_basis string, slice_date date, filter string, cursor string, "
                "attempt_no bigint, answered_at timestamp_ntz, status bigint, body string")

REFRESH_REQUESTS = ("request_id bigint, requested_at timestamp_ntz, source string, date_basis string, "
                    "start_date date, stop_date date, work_limit bigint, today date")

STORED_FILES = "container string, path string, size_bytes bigint, modified_at timestamp_ntz"

EXPORT_LINES = "container string, path string, line_no bigint, line string"

IMPORT_BATCHES = ("batch_id string, import_id string, container string, path string, source_name string, "
                  "registered_at timestamp_ntz")

IMPORT_RESULTS = "batch_id string, batch_status string, result_status string, failure_detail string"

IMPORT_PROFILES = ("import_source string, processor_name string, processor_version string, source_name string, "
                   "expected_reference_count bigint")

TABLE_SCHEMAS = {
    "works": WORKS, "work_pages": WORK_PAGES, "scan_answers": SCAN_ANSWERS, "refresh_requests": REFRESH_REQUESTS,
    "stored_files": STORED_FILES, "export_lines": EXPORT_LINES, "import_batches": IMPORT_BATCHES,
    "import_results": IMPORT_RESULTS, "import_profiles": IMPORT_PROFILES,
}
