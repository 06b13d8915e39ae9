"""Message encoding and idempotent writes of published results."""
