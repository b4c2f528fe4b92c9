"""Structured Streaming forms of the fleet jobs.

Every stream uses ``foreachBatch`` and writes each micro-batch's output to
an ``epoch=<id>`` folder of its tables, overwriting that folder if the
batch is replayed after a failure.  Progress lives in the stream's
checkpoint, state lives in tables, so a restart resumes where it stopped
and never writes a row twice.
"""
