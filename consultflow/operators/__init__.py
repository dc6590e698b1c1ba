"""DataFrame operators: unnesting, size-checked joins, version dedup, graph components, similarity."""
