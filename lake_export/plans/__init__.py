"""End-to-end jobs over a lake root: exports, request batches and reports."""
