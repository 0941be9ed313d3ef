"""Job entry points. Each takes a session and a data directory and returns its main result as a DataFrame.

Jobs that write output also take ``output_dir``; see :class:`foldsmith.sources.runs.JobRun` for how they resume.
The ``*_sql`` modules hold DuckDB reference queries that the tests check the corresponding jobs against.
"""
