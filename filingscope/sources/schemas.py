"""Schemas for the input tables and the tables persisted between runs."""

TEXT_COLUMNS = (
    "section_1",
    "section_1a",
    "section_2",
    "section_3",
    "section_7",
    "section_7a",
    "section_8",
)

FILINGS_SCHEMA = (
    "filing_id bigint, filename string, cik string, year int, split string, "
    + "".join(f"{column} string, " for column in TEXT_COLUMNS)
    + "landed_at timestamp_ntz"
)
DIRECTORY_SCHEMA = "entry_pos bigint, cik_str string, ticker string, title string"
DOWNLOADS_SCHEMA = "download_id bigint, body string, fetched_at timestamp_ntz"
REQUESTS_SCHEMA = "request_id bigint, company string, year int, filing_type string, requested_at timestamp_ntz"
CATALOG_SCHEMA = (
    "variable string, query string, sections array<string>, keywords array<string>, pattern string, "
    "query_embedding array<float>"
)
QUESTIONS_SCHEMA = (
    "question_id bigint, filing_id bigint, variable string, top_k int, query_embedding array<float>, "
    "asked_at timestamp_ntz"
)
VECTORS_SCHEMA = "vector_id bigint, filing_id bigint, input_pos int, embedding array<float>, embedded_at timestamp_ntz"
REPLIES_SCHEMA = (
    "reply_id bigint, request_id bigint, company string, year int, variable string, model string, body string, "
    "error_code string, prompt_tokens int, completion_tokens int, latency_ms int, replied_at timestamp_ntz"
)
LABELS_SCHEMA = "company string, year int, variable string, value string"
UPLOADS_SCHEMA = "upload_id bigint, body string, uploaded_at timestamp_ntz"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

INPUT_TABLES = {
    "filings": FILINGS_SCHEMA,
    "ticker_directory": DIRECTORY_SCHEMA,
    "directory_downloads": DOWNLOADS_SCHEMA,
    "filing_requests": REQUESTS_SCHEMA,
    "variable_catalog": CATALOG_SCHEMA,
    "variable_questions": QUESTIONS_SCHEMA,
    "chunk_vectors": VECTORS_SCHEMA,
    "model_replies": REPLIES_SCHEMA,
    "ground_truth": LABELS_SCHEMA,
    "label_uploads": UPLOADS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}

CHUNK_FIELDS_SCHEMA = "chunk_id string, section string, section_pos int, chunk_pos int, text string, words int"
CHUNKS_SCHEMA = f"filing_id bigint, {CHUNK_FIELDS_SCHEMA}"
INDEXED_FILINGS_SCHEMA = f"filing_id bigint, chunks array<struct<{CHUNK_FIELDS_SCHEMA}>>, vectors array<array<float>>"
LABEL_LINES_SCHEMA = f"upload_id bigint, uploaded_at timestamp_ntz, line_no int, status string, {LABELS_SCHEMA}, raw string"
RESULTS_SCHEMA = "company string, year int, variable string, ground_truth string, extracted_values string, match boolean"

# A run covers one company and year; a case is one variable within a run.
RUN_KEY = ["company", "year"]
CASE_KEY = ["company", "year", "variable"]
RESULT_COLUMNS = [*CASE_KEY, "ground_truth", "extracted_values", "match"]
