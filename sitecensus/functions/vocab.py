"""Fixed vocabularies of the inventory data model."""

# Document kinds, in display order; the first six are the core kinds a
# company is scored on.
KINDS = (
    "financial_statement",
    "budget",
    "model",
    "board_deck",
    "investor_update",
    "cap_table",
    "valuation",
    "diligence",
    "legal",
    "financing",
    "other",
)
CORE_KINDS = KINDS[:6]

# Kinds worth downloading for statement extraction.
CANDIDATE_KINDS = ("financial_statement", "budget", "model", "board_deck")

# Coverage label by number of core kinds present: 0, 1, 2-3, 4-5, 6.
COVERAGE_LABELS = ("none", "thin", "partial", "partial", "strong", "strong", "full")
# Display order of coverage labels, best first.
LABEL_ORDER = ("full", "strong", "partial", "thin", "none")

# Statement families an extracted statement unit can carry.
STATEMENT_FAMILIES = (
    "balance_sheet",
    "income_statement",
    "cash_flow",
    "shareholders_equity",
    "other_financial",
    "unclassified",
)

# File extensions (lower case, with the dot) counted as Excel and as PDF.
EXCEL_EXTENSIONS = (".xlsx", ".xls", ".xlsm", ".xlsb")
PDF_EXTENSIONS = (".pdf",)

# Owner recorded for files no company folder claims.
UNASSIGNED = "(unassigned)"

# Site areas a default view shows when they exist.
DEFAULT_SITE_COPIES = ("live", "final")

# Copy suffixes stripped from a lower-cased base name when looking for copies.
COPY_SUFFIXES = (" (v2)", " - copy", " (1)", "_final_final", " final", " draft", " v3")

# Columns every inventory table must carry.
REQUIRED_FILE_COLUMNS = ("file_path", "file_name", "company_id", "fund", "site_copy", "content_kind")

# Column order of the exported inventory table.
FILE_COLUMNS = (
    "file_path",
    "file_name",
    "company_id",
    "fund",
    "site_copy",
    "content_kind",
    "kind_source",
    "format",
    "is_excel_pdf",
    "is_core_kind",
    "size",
    "size_mb",
    "top_folder",
    "webUrl",
    "lastModifiedDateTime",
)

# Transfer rate assumed by download plans, in MB per second.
DOWNLOAD_MB_PER_S = 3
