"""Table operators that any keyed dataset can use: one row per key, global numbering."""
