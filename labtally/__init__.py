"""labtally: lab-reservation usage reporting on Apache Spark.

The package computes per-person usage reports over site rosters and
reservation facts, consolidates reports across sites, ingests stored remote
reports, exports spreadsheet-friendly CSV, and runs the analyses a lab
operations team needs around that report, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
