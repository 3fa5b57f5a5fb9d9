"""Structured Streaming jobs over landed files.

- :mod:`settlekit.streaming.silver`: landed files to append-only silver tables.
- :mod:`settlekit.streaming.gold`: change-capture flows applied per micro-batch.
- :mod:`settlekit.streaming.results`: reconciliation results kept current by
  recomputing only touched transactions, with incrementally kept reports.
- :mod:`settlekit.streaming.orphan_watch`: settlements whose transaction
  does not land in time.
"""
