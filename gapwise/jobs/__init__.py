"""Batch jobs that write tables.

Each job takes DataFrames and an output folder, and is safe to rerun because a run's tables are
committed atomically. The named query at the end of each module runs its job on the tables in
``data_dir``, writes to the cluster's shared folder, and returns the output.
"""
