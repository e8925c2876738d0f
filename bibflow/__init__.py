"""bibflow: incremental ingestion of scholarly catalogue records on Apache Spark.

The library selects work records by created or updated date, cleans their
identifiers, authors, venues, locations, topics and citation links, rebuilds
abstracts from inverted indexes, gives every record a conversion status,
audits each scan for completeness and exports ordered JSON Lines parts with an
import manifest and a run ledger, so that each batch or streaming refresh
resumes where the last one finished.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and fuses the narrow stages.
"""

__version__ = "0.1.0"
