"""Column functions: payload flattening, ID-number fields, day parsing, text and clock helpers.

All are built from Spark's own SQL functions, so they run inside whole-stage
code generation and never leave the JVM.
"""
