"""Load orchestration: which business days to load, in what order, and how each run is logged."""
