"""Batch jobs.

Every job takes a Spark session, a source (a directory of input tables or a `LoanBook`) and optional
`Settings`, and returns a DataFrame. Jobs that persist output also take `out_dir`; if it is omitted,
they write to a temporary directory that exists for the lifetime of the Spark application.
"""
