"""Finance business logic implemented as DataFrame transformations."""
