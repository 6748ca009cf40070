"""lakeshore: a sales lakehouse on PySpark.

Raw sales CSV batches land in a landing folder; a daily load takes one batch through a bronze table (strings plus
lineage), a silver table (leniently typed, totalled and fingerprinted) and an upsert into the gold fact
(partitioned by year and month), then recomputes customer and product summaries and publishes them.

Packages:
    functions   scalar Column expressions (lenient parsing, totals, fingerprints, partition values)
    operators   DataFrame operators (typing, header analysis, the keyed upsert, measures, ranking)
    sources     landing files, lake tables and the warehouse sink
    plans       the jobs: layer loads, the daily run, run-log replay, audits and reports
    streaming   continuous ingestion of arriving landing files
"""
