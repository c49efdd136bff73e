"""Column expressions: tokenizer, recodes, scoring profiles and time buckets."""
