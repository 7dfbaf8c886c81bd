"""Reading sheet tables and writing results.

Sources: the sheet catalog (``works``), online sheet rows (``signup_rows``),
on-site sheet rows (``walkin_rows``) and later syncs (``row_edits``), stored
as Parquet; plus per-sheet CSV or Parquet exports with their own headers.
Sinks: result tables, an overwrite of an existing dashboard target and new
all-text snapshots.
"""
