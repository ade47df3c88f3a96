"""Entry points that run warehouse jobs on a data folder in a single call.

Each entry point reads the folder's line archive or stored tables, runs the job, and returns results
read back from the output. The input folder is never modified: tables are written to ``output``, or to
scratch space if it is omitted, which makes the call a dry run.
"""
