"""Whole jobs over a folder of raw tables. Each ``run_*`` function takes a
session and the tables folder and returns the job's result DataFrame; jobs
that write tables put them below the session's checkpoint folder."""
