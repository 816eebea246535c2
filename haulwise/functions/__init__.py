"""Column expressions used to build documents, keys and ledger entries.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation; no Python runs per row.
"""
