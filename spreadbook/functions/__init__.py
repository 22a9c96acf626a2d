"""Column helpers: exact rounding, shared measures, join safety and quantiles."""
