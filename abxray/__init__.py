"""abxray: explainable antibiotic-resistance prediction from hospital event tables, on Spark."""

__version__ = "0.1.0"
