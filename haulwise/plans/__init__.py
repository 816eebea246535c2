"""End-to-end jobs built from the operators: ticks, cleanup, previews, reports."""
