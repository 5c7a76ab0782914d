"""Structured Streaming jobs that update results as transaction files arrive in an inbox directory.

Most jobs include every transaction, however late. ``daily_close`` and ``stock_events`` instead emit final results as
their watermark advances and store late rows separately. Each ``start_*`` function starts a query that processes the
available files and stops, or keeps running if given a trigger ``interval``. Restarted queries resume from their
checkpoint. Each ``stream_*`` job replays the archived runs through these queries, restarting them partway through.
"""
