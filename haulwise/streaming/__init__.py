"""The export tick driven by Structured Streaming micro-batches."""
