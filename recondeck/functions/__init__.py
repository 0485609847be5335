"""Column expressions: finding wording, ticket summaries, request bodies, name folding."""
