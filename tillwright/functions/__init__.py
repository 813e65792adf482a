"""Column-level functions: built-in Spark expressions only, so they stay inside
whole-stage code generation."""
