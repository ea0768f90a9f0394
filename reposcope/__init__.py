"""reposcope: Spark jobs over mirrored repository change records.

The library cleans and deduplicates change records reported by mirrors,
builds file snapshots and histories, verifies fetched file texts, audits
copies of repository content found on other sites for credit, and keeps
these tables current from streams.  Every job is a DataFrame plan; see
``reposcope.plans`` for the queries and ``reposcope.streaming`` for the
streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
