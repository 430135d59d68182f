"""Reusable relational building blocks (deduplication, lookups, top-k,
shares, modes, ordinals, episodes, sketches) written with DataFrame
operations only."""
