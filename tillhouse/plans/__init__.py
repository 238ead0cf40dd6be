"""Batch loads: cleaning, the star schema, the marts and their incremental maintenance."""
