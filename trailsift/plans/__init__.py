"""The jobs: each reads its sources, applies operators, writes its outputs and returns its result.

A job takes a session and paths. Where ``output_dir`` or ``store_dir`` is optional, leaving it out
keeps the outputs in scratch space for as long as the application runs.
"""
