"""Long-running jobs on Structured Streaming.

Every job is a streaming query whose ``foreachBatch`` prepares the batch once, hands the
batch's sorted results to an optional callback, and stores them idempotently, so that a
job can stop at any point and resume from its checkpoint without losing or repeating a
batch. Time keys (batch ends, windows) are columns computed from the data's own
timestamps, which makes the results independent of how the stream is cut into
micro-batches.
"""
