"""Column expressions that stay in Spark's generated code: amounts, row hashes, salts."""
