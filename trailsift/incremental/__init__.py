"""State tables and the incremental update steps that merge a batch of new rows into them.

Each step reads only the stored rows affected by its batch and never rereads raw input from earlier
batches. Scheduled and streaming jobs share the same steps.
"""
