"""Column expressions; every one is a native Spark expression that stays inside whole-stage codegen."""
