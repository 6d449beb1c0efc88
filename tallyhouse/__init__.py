"""Financial planning and analysis on Spark: from raw extracts to marts, controls and commentary."""

__version__ = "0.1.0"
