"""Structured Streaming jobs that keep the build's tables current as files arrive,
upserting into bucketed tables so restarts neither lose nor repeat a batch."""

# New files that a batch takes at most. Batches are limited by size, not by a number of files: each
# one rewrites the buckets it touches, so a release in many small files must not make many batches.
BATCH_BYTES = 4 << 30
