"""Streaming jobs: the batch jobs kept current as input files arrive.

Each job reads its raw table with ``readStream`` and writes a small summary of
every micro-batch as a part of its own. Reading merges the parts, so a result
always reflects all committed input, and a micro-batch replayed after a restart
neither loses nor doubles rows.
"""
