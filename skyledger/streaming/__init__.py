"""Structured Streaming jobs that keep stored tables current as flight files land.

Corrections arrive months late and none may be dropped, so no watermark can bound state that is
kept per flight. Such state therefore lives in append-only *ledgers*, and not in the state store. A
batch looks up its own keys there, appends what it changes, and rewrites only the days of its output
in which something changed. Stale and repeated reports rewrite nothing.
"""
