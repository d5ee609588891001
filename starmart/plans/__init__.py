"""Solar warehouse pipelines: stages, checks, loads, updates and reports."""
