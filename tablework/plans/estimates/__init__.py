"""Fast sketch-based estimates for planning table copies and computing approximate counts."""
