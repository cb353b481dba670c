"""DataFrame operators: log hygiene, parsing, validation, projection, share chains."""
