"""Jobs that write to a store, one labelled load at a time.

A load is a streaming micro-batch, a scheduled run or a full backfill. Jobs are idempotent:
rerunning with the same label completes any unfinished work without writing duplicates.
"""
