"""End-to-end batch jobs that read an input location and write reports or tables."""
