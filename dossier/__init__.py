"""dossier: credit-report feeds turned into flat applicant tables on Spark.

Three data providers deliver nested JSON reports, one document per line:
JA (multi-lender borrowing statistics), TZ (phone-number credit reports) and
BR (loan-application intent, in a nested and a flat dialect, plus a
special-list lookup). The library decodes them with explicit schemas,
validates every line, extracts features, joins the feeds into applicant
profiles and writes CSV, in batch and with Structured Streaming.

Everything is expressed as DataFrame column expressions so Catalyst plans it
and rows never cross into Python workers.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
