"""A Spark data lake for monthly vehicle price catalogues, from landed files to reports."""

__version__ = "0.1.0"
