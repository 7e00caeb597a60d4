"""Column expressions that use only built-in Spark functions, to benefit from code generation."""
