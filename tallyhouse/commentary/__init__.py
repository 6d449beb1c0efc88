"""Generate, validate and release automated finance commentary."""
