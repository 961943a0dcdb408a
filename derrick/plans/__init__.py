"""The jobs: one function per published dataset or report.

Every job takes a Spark session and the folder holding the source tables,
reads what it needs with declared schemas and returns a DataFrame. The
building blocks take DataFrames, so the same logic runs on any source.
"""
