"""Structured Streaming jobs: message encoding, redelivery removal, restartable file
sinks, replays, serving-table upserts, lambda serving and event-time windows.

Every operator takes a streaming DataFrame, so any source works (files, or Kafka where its
connector is installed). Runs use ``trigger(availableNow=True)``: process what is there,
then stop; the checkpoint makes the next run continue where this one ended.
"""
