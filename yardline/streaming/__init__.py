"""Structured Streaming ingests: feeds read as they land, restartable from checkpoints.

Each job reads a folder that a feed lands files into, and runs until
everything available has been processed (``availableNow``) or forever
(``processingTime``). Progress lives in the checkpoint folder, so a stopped or
failed job resumes without losing or doubling data.

* Weekly stats: each micro-batch adds only lines whose id is not stored yet,
  however late they land.
* Season totals: a streaming aggregation over the stored weekly stats, whose
  updated totals are merged into the totals table by season.
* Projections and matchups: each micro-batch is merged into its table so the
  newest fetch of a key wins; replaying a batch gives the same table.
"""
