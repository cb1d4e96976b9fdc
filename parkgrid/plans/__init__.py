"""End-to-end jobs: documents, search-index export and the batch pipeline."""
