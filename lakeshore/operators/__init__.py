"""DataFrame operators: typing and lineage transforms, header analysis, the keyed upsert, measures and ranking."""
