"""Column expressions shared by the jobs: month handling, file names, text canonical forms, ids."""
