"""Structured Streaming jobs that process files from a landing directory.

No job sets a watermark: late sightings are processed and duplicates are detected regardless of
delay. Results therefore do not depend on micro-batch boundaries or restarts. The trade-off is
unbounded state, which is why it is stored in RocksDB rather than on the heap.
"""
