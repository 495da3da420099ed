"""mailtrail: contact e-mail extraction from captured article documents, on Spark.

The package turns a sheet of article keys (DOIs), a snapshot of open-access metadata
lookups, a log of captured document fetches, the page texts of fetched PDFs and captured
publisher landing pages into a table of contact addresses with their provenance, plus one
outcome record per sheet line. Every step is a DataFrame-to-DataFrame function; nothing
is fetched from the network.

Layout:
    sources/    declared schemas and readers of the input tables
    functions/  column expressions (key normalisation, e-mail pattern, URL parts, JSON fields, ...)
    operators/  DataFrame -> DataFrame steps (metadata, fetches, pages, outcomes, contacts, ...)
    plans/      whole jobs that read inputs and write outputs, and one entry per report
    streaming/  Structured Streaming variants of the extraction
"""

__version__ = "0.1.0"
