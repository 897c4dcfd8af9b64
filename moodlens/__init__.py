"""moodlens: sentiment analytics over short social posts, on Spark.

Raw messages from a post topic are decoded with a fixed schema, scored with a
lexicon-and-rule model, stored by post id, checked against alert thresholds and
summarised in reports. The same DataFrame transforms run in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
