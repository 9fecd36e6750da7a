"""tunekiln: Spark jobs for the data side of chat-model post-training.

Chat corpora and preference pairs become reproducible training shards
(cleaning, splitting, rendering, tokenizing, length filtering, loss masking,
batching); token scores become supervised and preference-loss metrics; and
benchmark predictions and training logs become metric tables. Every step is a
DataFrame -> DataFrame function, so steps compose with ``DataFrame.transform``
and run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
