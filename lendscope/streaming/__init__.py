"""Structured Streaming versions of the stateful jobs.

Each job reads its table as a file stream, keeps its state in a checkpoint,
and writes every micro-batch with ``foreachBatch`` under a folder named by the
batch id, so a batch replayed after a restart overwrites its own output and
nothing is lost or counted twice.
"""
