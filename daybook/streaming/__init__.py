"""Structured Streaming forms of the feed snapshot, line de-duplication, order upserts and
the line-to-order join. Every query keeps its progress in a checkpoint folder, so a
stopped query restarts from its last completed micro-batch."""
