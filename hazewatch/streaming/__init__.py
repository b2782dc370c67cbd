"""Continuous versions of the jobs, run by Structured Streaming with ``foreachBatch``.

Each micro-batch is written into stored state as its own ``batch_id=N`` folder, in
overwrite mode, so a micro-batch replayed after a restart rewrites the same folder and
changes nothing. The current state is the latest image per key over all folders, which
makes the result independent of arrival order, repeats and late records.
"""
