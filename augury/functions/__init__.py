"""Column-level building blocks: seeded hashes, argmax, text tokens."""
