"""Column expressions built from Spark SQL functions, so they stay inside whole-stage codegen."""
