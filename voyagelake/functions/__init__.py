"""Column expressions: parsing rules, scores, text enrichment, embeddings and vectors."""
