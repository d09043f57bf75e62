"""Batch jobs: each function takes a session and a table folder and returns a DataFrame.

The folder holds the raw inputs (``card_messages``, ``cardholders``,
``merchants``, ``watchlist_sheet``, ``watchlist_drops``) as Parquet.  Jobs
compose operators lazily; the caller decides whether to collect, write or
stream the result.
"""
