"""DataFrame-to-DataFrame building blocks of the attendance jobs."""
