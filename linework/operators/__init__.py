"""DataFrame-to-DataFrame building blocks: tags, aggregates, joins, ranking, ordering within keys,
matrices, graphs, spectral and learned models, and versioned-table upserts."""
