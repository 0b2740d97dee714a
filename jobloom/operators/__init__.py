"""DataFrame transforms: cleaning, extraction, load deltas and skew-safe building blocks."""
