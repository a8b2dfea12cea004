"""Models fitted on the catalogue and the price log, with their evaluation metrics."""
