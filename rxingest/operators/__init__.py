"""DataFrame operators: XML parse and validation, nested reshaping, dedup, schema inference."""
