"""Jobs that run operators end to end and write their results."""
