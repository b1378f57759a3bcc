"""Structured Streaming jobs over landing tables that grow while they are read.

Built-in state (streaming aggregations, ``dropDuplicates``) keeps per-key
state where its semantics fit.  Where a batch must be merged with what came
before in a way no built-in operator expresses (a crawl's chain verdict, a
warehouse load per completed run), ``foreachBatch`` writes each batch's
results to a log partition named by the batch id; a replayed batch rewrites
its own partition, so a restart from the checkpoint repeats nothing.
"""
