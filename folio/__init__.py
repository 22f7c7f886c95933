"""folio: document-collection search, reorganisation and table reconciliation on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``folio.functions`` - Column expressions (text normalisation, path parts, name features).
* ``folio.sources`` - readers: table loading, file catalogues, page decoding, term lists.
* ``folio.operators`` - table jobs: term matching, batching, reconciliation, relabelling,
  merging, splitting, rotation fixes, folder layout and asset compaction.
* ``folio.sinks`` - writers for reports, page tables and partitioned layouts.
* ``folio.plans`` - complete jobs over a folder of Parquet tables, one function per job.
* ``folio.streaming`` - continuous variants of term search and rotation bookkeeping.
"""

__version__ = "0.1.0"
