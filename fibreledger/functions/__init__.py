"""Column expressions that use only Spark built-in functions, so they stay within whole-stage codegen."""
