"""The batch jobs, by subject.

Each subject's modules hold functions from DataFrames to DataFrames. Its ``jobs`` module holds the
entry points: they take a session and a data folder, read the tables, write what is to be kept and
return the result. Jobs that write take a folder for it, or use a new one in the shared folder.
"""
