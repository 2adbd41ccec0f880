"""Continuous forms of the jobs on Structured Streaming.

Every job reads its topic tables as file streams, keeps its progress and state
in a checkpoint folder, and writes either through the exactly-once file sink
or through ``foreachBatch`` with writes that are idempotent per batch id, so a
restart from the checkpoint neither loses nor repeats output.
"""
