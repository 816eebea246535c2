"""Table-level operators of the export: extraction, documents, state, delivery."""
