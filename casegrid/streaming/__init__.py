"""Long-running jobs on Structured Streaming.

Each job reads a topic (Kafka, or landed Parquet files) as a stream and
does its work in ``foreachBatch``, where the batch operators of
``casegrid.operators`` apply unchanged. Every job needs a checkpoint
folder; its stores are written so that replaying a micro-batch after a
failure changes nothing.
"""
