"""Structured Streaming versions of the incremental jobs.

Every job takes a streaming DataFrame (``file_stream`` builds one over a
folder of Parquet files), keeps its progress in a checkpoint folder and, when
run with an available-now trigger, processes everything present and stops.
Sinks are exactly-once in effect: file sinks commit through their metadata
log; the staging append writes each micro-batch to a folder named by its
epoch, so a replayed epoch overwrites instead of duplicating; summaries merge
absolute per-key values, so merging a replayed epoch again changes nothing.
"""
